-- Simulated present values per batch date and hierarchy level, from the newest deliveries (DuckDB).
WITH {classified}, {member_cells},
delivered AS (SELECT DISTINCT sender, batch_date, feed, time_token, name FROM c
              WHERE status = 'ok' AND name IN (SELECT archive FROM member_lines)),
newest AS (SELECT batch_date, name FROM delivered
           QUALIFY row_number() OVER (PARTITION BY sender, batch_date, feed ORDER BY time_token DESC, name DESC) = 1),
v AS (
  SELECT n.batch_date,
         nullif(max(value) FILTER (WHERE column_name = 'PORTFOLIO_HIER_NAME'), 'Null') AS path,
         max(value) FILTER (WHERE column_name = 'PV_START_AMT') AS pv_start,
         max(value) FILTER (WHERE column_name = 'PV_END_AMT') AS pv_end
  FROM cell JOIN newest n ON n.name = cell.archive
  WHERE table_name = 'risk_kpi_sim'
  GROUP BY n.batch_date, archive, member, line_no),
level AS (
  SELECT *, unnest(CASE WHEN path IS NULL THEN [NULL] ELSE list_transform(
    generate_series(1, len(string_split(path, '/'))), lambda n: array_to_string(string_split(path, '/')[1:n], '/')) END) AS hierarchy
  FROM v
  WHERE regexp_full_match(pv_start, '-?[0-9]+(\.[0-9]+)?') AND regexp_full_match(pv_end, '-?[0-9]+(\.[0-9]+)?'))
SELECT batch_date, hierarchy, sum(CAST(pv_start AS DOUBLE)) AS pv_start, sum(CAST(pv_end AS DOUBLE)) AS pv_end,
       count(*) AS n_rows
FROM level GROUP BY 1, 2
