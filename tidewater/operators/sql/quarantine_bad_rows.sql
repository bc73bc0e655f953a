-- First quality problem of each non-empty data line of a contract member (DuckDB).
WITH {member_cells},
f AS (
  SELECT d.archive, d.member, d.line_no, len(d.vals) <> len(h.names) AS bad_count
  FROM dat d JOIN hdr h USING (archive, member) WHERE d.t <> ''),
q AS (
  SELECT archive, member, line_no,
         max(value) FILTER (WHERE column_name = 'KEY_DATE' AND present) AS key_date,
         bool_or(ends_with(column_name, '_AMT') AND present AND value IS NOT NULL
                 AND NOT regexp_full_match(value, '-?[0-9]+(\.[0-9]+)?')) AS bad_amt
  FROM cell GROUP BY 1, 2, 3)
SELECT f.archive, f.member, f.line_no,
       CASE WHEN bad_count THEN 'field_count'
            WHEN key_date IS NULL OR NOT regexp_full_match(key_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                 OR try_strptime(key_date, '%Y-%m-%d') IS NULL THEN 'key_date'
            WHEN bad_amt THEN 'amount' END AS reason
FROM f JOIN q USING (archive, member, line_no)
