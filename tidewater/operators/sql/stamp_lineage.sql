-- Lineage stamps of every data line of the chosen deliveries' contract members (DuckDB).
-- creationts is the fixed load time of the lineage report.
WITH {classified},
chosen AS (
  SELECT g.name, c.sender, c.batch_date, c.feed,
         CASE WHEN CAST(substr(c.time_token, 1, 2) AS INT) <= 23 AND CAST(substr(c.time_token, 3, 2) AS INT) <= 59
                   AND CAST(substr(c.time_token, 5, 2) AS INT) <= 59
              THEN strftime(strptime(c.batch_date, '%Y%m%d'), '%Y-%m-%d') || 'T' || substr(c.time_token, 1, 2)
                   || ':' || substr(c.time_token, 3, 2) || ':' || substr(c.time_token, 5, 2) || '.'
                   || substr(c.time_token, 7, 3) || '000' END AS fts
  FROM gate g JOIN c USING (name) WHERE g.chosen),
km AS (SELECT DISTINCT member, table_name, feed FROM member_contracts)
SELECT l.archive, l.member, l.line_no, km.table_name, '2026-01-05T10:00:00.000000' AS creationts,
       o.fts AS filecreationts
FROM member_lines l
JOIN chosen a ON a.name = l.archive
JOIN km ON km.member = l.member
LEFT JOIN chosen o ON o.sender = a.sender AND o.batch_date = a.batch_date AND o.feed = km.feed
WHERE l.line_no > 1
