-- Per contract member: header columns kept by the contract and those dropped, in header order (DuckDB).
WITH {member_cells},
kc AS (SELECT member, list(lower(column_name)) AS cols FROM k GROUP BY member)
SELECT h.archive, h.member,
       array_to_string(list_filter(h.names, lambda x: list_contains(kc.cols, lower(x))), ';') AS kept,
       array_to_string(list_filter(h.names, lambda x: NOT list_contains(kc.cols, lower(x))), ';') AS dropped
FROM hdr h JOIN kc USING (member)
