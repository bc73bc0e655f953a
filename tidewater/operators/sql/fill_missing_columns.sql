-- Per table and contract column: members whose header lacks it and their data lines (DuckDB).
WITH {member_cells},
hk AS (
  SELECT h.archive, h.member, km.table_name, k.column_name,
         list_contains(list_transform(h.names, lambda x: lower(x)), lower(k.column_name)) AS present
  FROM hdr h JOIN km USING (member) JOIN k USING (member)),
cnt AS (SELECT archive, member, count(*) FILTER (WHERE line_no > 1) AS n FROM member_lines GROUP BY 1, 2)
SELECT hk.table_name, hk.column_name, count(*) AS n_members, CAST(sum(coalesce(cnt.n, 0)) AS BIGINT) AS n_rows
FROM hk LEFT JOIN cnt USING (archive, member)
WHERE NOT hk.present
GROUP BY 1, 2
