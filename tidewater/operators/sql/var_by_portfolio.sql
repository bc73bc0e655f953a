-- Value at risk per sender, key date, portfolio and scenario from chosen deliveries (DuckDB).
WITH {classified}, {member_cells},
v AS (
  SELECT g.sender,
         max(value) FILTER (WHERE column_name = 'KEY_DATE') AS kd,
         max(value) FILTER (WHERE column_name = 'PORTFOLIO_NAME') AS pf,
         max(value) FILTER (WHERE column_name = 'PARAM_SCE_COMPOSITION_NAME') AS sc,
         max(value) FILTER (WHERE column_name = 'VAR_AMT') AS amt
  FROM cell JOIN gate g ON g.name = cell.archive AND g.chosen
  WHERE table_name = 'var_history'
  GROUP BY g.sender, archive, member, line_no)
SELECT sender, kd AS key_date, pf AS portfolio_name, sc AS scenario,
       sum(CASE WHEN regexp_full_match(amt, '-?[0-9]+(\.[0-9]+)?') THEN CAST(amt AS DOUBLE) END) AS var_total,
       count(*) AS n_rows,
       count(*) FILTER (WHERE amt IS NOT NULL AND NOT regexp_full_match(amt, '-?[0-9]+(\.[0-9]+)?')) AS n_unparsed
FROM v GROUP BY 1, 2, 3, 4
