-- Latest delivered impairment row per position key over the chosen deliveries (DuckDB).
WITH {classified}, {member_cells},
chosen AS (
  SELECT g.name, c.sender, c.batch_date, c.feed,
         CASE WHEN CAST(substr(c.time_token, 1, 2) AS INT) <= 23 AND CAST(substr(c.time_token, 3, 2) AS INT) <= 59
                   AND CAST(substr(c.time_token, 5, 2) AS INT) <= 59
              THEN strftime(strptime(c.batch_date, '%Y%m%d'), '%Y-%m-%d') || 'T' || substr(c.time_token, 1, 2)
                   || ':' || substr(c.time_token, 3, 2) || ':' || substr(c.time_token, 5, 2) || '.'
                   || substr(c.time_token, 7, 3) || '000' END AS fts
  FROM gate g JOIN c USING (name) WHERE g.chosen),
h AS (
  SELECT a.sender, a.batch_date, cell.archive, cell.line_no,
         max(value) FILTER (WHERE column_name = 'KEY_DATE') AS KEY_DATE,
         max(value) FILTER (WHERE column_name = 'POSITION_ID') AS POSITION_ID,
         max(value) FILTER (WHERE column_name = 'POSITION_SUB_ID') AS POSITION_SUB_ID,
         max(value) FILTER (WHERE column_name = 'POS_COMPONENT_ID') AS POS_COMPONENT_ID,
         max(value) FILTER (WHERE column_name = 'STAGE_LLP_CC_ID') AS STAGE_LLP_CC_ID,
         max(value) FILTER (WHERE column_name = 'GLLP_CC_AMT') AS GLLP_CC_AMT
  FROM cell JOIN chosen a ON a.name = cell.archive
  WHERE table_name = 'hgb_position'
  GROUP BY 1, 2, 3, 4),
hs AS (
  SELECT h.*, o.fts AS filecreationts,
         row_number() OVER (PARTITION BY h.sender, h.KEY_DATE, h.POSITION_ID, h.POSITION_SUB_ID, h.POS_COMPONENT_ID
                            ORDER BY o.fts DESC NULLS LAST, h.line_no DESC) AS rn
  FROM h LEFT JOIN chosen o ON o.sender = h.sender AND o.batch_date = h.batch_date AND o.feed = 'IMP'
  WHERE h.POSITION_ID IS NOT NULL)
SELECT sender, KEY_DATE, POSITION_ID, POSITION_SUB_ID, POS_COMPONENT_ID, STAGE_LLP_CC_ID, GLLP_CC_AMT, filecreationts
FROM hs WHERE rn = 1
