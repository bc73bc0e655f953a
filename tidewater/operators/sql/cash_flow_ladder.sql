-- Cash flows per batch, portfolio and calendar year of the flow date (DuckDB).
WITH {classified}, {member_cells},
v AS (
  SELECT g.sender, g.batch_date,
         max(value) FILTER (WHERE column_name = 'PORTFOLIO_NAME') AS pf,
         max(value) FILTER (WHERE column_name = 'CF_DATE') AS d,
         max(value) FILTER (WHERE column_name = 'CF_VALUE_AMT') AS amt
  FROM cell JOIN gate g ON g.name = cell.archive AND g.chosen
  WHERE table_name = 'cash_flow'
  GROUP BY g.sender, g.batch_date, archive, member, line_no),
p AS (
  SELECT sender, batch_date, pf,
         CASE WHEN regexp_full_match(trim(d), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
              THEN CAST(try_strptime(trim(d), '%Y-%m-%d') AS DATE) END AS cf_date,
         CASE WHEN regexp_full_match(amt, '-?[0-9]+(\.[0-9]+)?') THEN CAST(amt AS DOUBLE) END AS a
  FROM v)
SELECT sender, batch_date, pf AS portfolio_name, CAST(year(cf_date) AS INT) AS cf_year, sum(a) AS cf_total,
       count(*) AS n_flows
FROM p WHERE cf_date IS NOT NULL AND a IS NOT NULL GROUP BY 1, 2, 3, 4
