-- Exposure and expected loss per sender, key date and bank from chosen deliveries (DuckDB).
WITH {classified}, {member_cells},
v AS (
  SELECT g.sender,
         max(value) FILTER (WHERE column_name = 'KEY_DATE') AS kd,
         max(value) FILTER (WHERE column_name = 'BANK_ID') AS bank,
         max(value) FILTER (WHERE column_name = 'EAD_AMT') AS ead,
         max(value) FILTER (WHERE column_name = 'ANALYTICAL_EL_AMT') AS el,
         max(value) FILTER (WHERE column_name = 'STATUS') AS st
  FROM cell JOIN gate g ON g.name = cell.archive AND g.chosen
  WHERE table_name = 'credit_portfolio'
  GROUP BY g.sender, archive, member, line_no)
SELECT sender, kd AS key_date, bank AS bank_id,
       sum(CASE WHEN regexp_full_match(ead, '-?[0-9]+(\.[0-9]+)?') THEN CAST(ead AS DOUBLE) END) AS ead_total,
       sum(CASE WHEN regexp_full_match(el, '-?[0-9]+(\.[0-9]+)?') THEN CAST(el AS DOUBLE) END) AS el_total,
       count(*) AS n_rows,
       count(*) FILTER (WHERE upper(trim(st)) = 'FINAL') AS n_final
FROM v GROUP BY 1, 2, 3
