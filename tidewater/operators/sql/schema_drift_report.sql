-- Contract columns missing from each member's header, header columns the contract lacks, and
-- contract columns named twice in different spellings (DuckDB).
WITH {member_cells},
hk AS (
  SELECT h.archive, h.member, h.names, k.column_name,
         len(list_filter(h.names, lambda x: lower(x) = lower(k.column_name))) AS hits,
         len(list_distinct(list_filter(h.names, lambda x: lower(x) = lower(k.column_name)))) AS spellings
  FROM hdr h JOIN k USING (member)),
hc AS (
  SELECT h.archive, h.member, unnest(h.names) AS column_name FROM hdr h),
extra AS (
  SELECT DISTINCT hc.archive, hc.member, hc.column_name
  FROM hc WHERE NOT EXISTS (SELECT 1 FROM k WHERE k.member = hc.member AND lower(k.column_name) = lower(hc.column_name)))
SELECT archive, member, column_name, 'missing' AS status FROM hk WHERE hits = 0
UNION ALL SELECT archive, member, column_name, 'extra' FROM extra
UNION ALL SELECT archive, member, column_name, 'ambiguous' FROM hk WHERE spellings >= 2
