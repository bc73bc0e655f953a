-- Fragment: delivered contract members parsed with their own headers (DuckDB).
-- ml: lines without a trailing CR; hdr: header names; dat: cell values of data lines;
-- cell: one row per data line and contract column, 'Null' where the header lacks it.
k AS (SELECT DISTINCT member, table_name, feed, position, column_name FROM member_contracts),
km AS (SELECT DISTINCT member, table_name, feed FROM k),
ml AS (
  SELECT archive, member, line_no, regexp_replace(text, '\r$', '') AS t
  FROM member_lines WHERE member IN (SELECT member FROM km)),
hdr AS (
  SELECT archive, member,
         list_transform(
           regexp_extract_all(';' || regexp_replace(t, '^' || chr(65279), ''), ';("(?:[^"]|"")*"|[^;]*)', 1),
           lambda f: trim(CASE WHEN length(f) >= 2 AND f[1] = '"' AND f[-1] = '"'
                               THEN replace(f[2:-2], '""', '"') ELSE f END)) AS names
  FROM ml WHERE line_no = 1),
dat AS (
  SELECT archive, member, line_no, t,
         list_transform(
           regexp_extract_all(';' || t, ';("(?:[^"]|"")*"|[^;]*)', 1),
           lambda f: CASE WHEN f = '' THEN NULL
                          WHEN length(f) >= 2 AND f[1] = '"' AND f[-1] = '"' THEN replace(f[2:-2], '""', '"')
                          ELSE f END) AS vals
  FROM ml WHERE line_no > 1),
pos AS (
  SELECT d.archive, d.member, d.line_no, d.vals, km.table_name, k.column_name, k.position,
         list_position(list_transform(h.names, lambda x: lower(x)), lower(k.column_name)) AS p
  FROM dat d JOIN hdr h USING (archive, member) JOIN km USING (member) JOIN k USING (member)),
cell AS (
  SELECT archive, member, line_no, table_name, column_name, p IS NOT NULL AS present,
         CASE WHEN p IS NULL THEN 'Null' ELSE vals[p] END AS value
  FROM pos)
