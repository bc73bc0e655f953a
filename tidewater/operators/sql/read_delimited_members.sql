-- Every cell of every contract member in long form, named by the member's own header (DuckDB).
WITH {member_cells},
x AS (
  SELECT d.archive, d.member, d.line_no, h.names, d.vals, unnest(generate_series(1, len(h.names))) AS i
  FROM dat d JOIN hdr h USING (archive, member))
SELECT archive, member, line_no, names[i] AS column_name, vals[i] AS value FROM x
