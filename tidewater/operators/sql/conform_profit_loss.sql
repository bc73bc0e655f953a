-- Delivered profit_loss rows in contract columns and order (DuckDB).
WITH {member_cells}
SELECT archive, member, line_no,
       max(value) FILTER (WHERE column_name = 'KEY_DATE') AS KEY_DATE,
       max(value) FILTER (WHERE column_name = 'PL_ITEM_NAME') AS PL_ITEM_NAME,
       max(value) FILTER (WHERE column_name = 'PARAM_SCE_COMPOSITION_NAME') AS PARAM_SCE_COMPOSITION_NAME,
       max(value) FILTER (WHERE column_name = 'VALIDITY_DATE') AS VALIDITY_DATE,
       max(value) FILTER (WHERE column_name = 'PORTFOLIO_NAME') AS PORTFOLIO_NAME,
       max(value) FILTER (WHERE column_name = 'GAIN_LOSS_ID') AS GAIN_LOSS_ID,
       max(value) FILTER (WHERE column_name = 'PL_ITEM_AMT') AS PL_ITEM_AMT
FROM cell WHERE table_name = 'profit_loss'
GROUP BY archive, member, line_no
