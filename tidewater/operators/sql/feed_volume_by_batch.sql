-- Non-empty data lines of contract members per feed of every complete batch (DuckDB).
WITH {classified},
cnt AS (
  SELECT archive, count(*) AS n FROM member_lines
  WHERE line_no > 1 AND regexp_replace(text, '\r$', '') <> ''
    AND member IN (SELECT member FROM member_contracts)
  GROUP BY archive)
SELECT g.sender, g.batch_date, g.feed, CAST(coalesce(sum(cnt.n), 0) AS BIGINT) AS n_rows
FROM gate g LEFT JOIN cnt ON cnt.archive = g.name
WHERE g.chosen
GROUP BY 1, 2, 3
