-- Run-length codes of every member line, built from per-character runs (DuckDB).
WITH ch AS (
  SELECT archive, member, line_no, unnest(string_split(text, '')) AS c,
         unnest(generate_series(1, len(string_split(text, '')))) AS i
  FROM member_lines WHERE text <> ''),
g AS (
  SELECT *, i - row_number() OVER (PARTITION BY archive, member, line_no, c ORDER BY i) AS grp FROM ch),
r AS (
  SELECT archive, member, line_no, c, grp, min(i) AS start, count(*) AS n FROM g GROUP BY ALL),
e AS (
  SELECT archive, member, line_no, string_agg(CAST(n AS VARCHAR) || c, '' ORDER BY start) AS encoded
  FROM r GROUP BY ALL)
SELECT m.archive, m.member, m.line_no,
       CASE WHEN m.text IS NULL THEN NULL WHEN m.text = '' THEN '' ELSE e.encoded END AS encoded
FROM member_lines m LEFT JOIN e USING (archive, member, line_no)
