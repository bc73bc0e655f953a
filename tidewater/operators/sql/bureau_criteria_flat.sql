-- One row per bureau criterion of every business partner (DuckDB).
WITH {request_partners},
b AS (SELECT path, request_pos, unit_pos, partner_pos, partner,
             CAST(json_extract(partner, '$.bureauDisclosure.bureauCriterias') AS JSON[]) AS cs FROM p1),
b1 AS (
  SELECT path, request_pos, unit_pos, partner_pos, partner, g.i AS criteria_pos, cs[g.i + 1] AS crit
  FROM b, LATERAL (SELECT unnest(generate_series(0, len(cs) - 1)) AS i) g WHERE cs IS NOT NULL)
SELECT path, CAST(request_pos AS INT) AS request_pos, CAST(unit_pos AS INT) AS unit_pos,
       CAST(partner_pos AS INT) AS partner_pos, CAST(criteria_pos AS INT) AS criteria_pos,
       json_extract_string(partner, '$.businessPartnerNumber') AS business_partner_number,
       TRY_CAST(json_extract_string(partner, '$.bureauDisclosure.bureauScore') AS INT) AS bureau_score,
       json_extract_string(crit, '$.bureauCriteriaType') AS criteria_type,
       json_extract_string(crit, '$.bureauCriteriaCode') AS criteria_code,
       TRY_CAST(json_extract_string(crit, '$.bureauCriteriaAmount') AS DOUBLE) AS criteria_amount,
       json_extract_string(crit, '$.bureauCriteriaEndDate') AS criteria_end_date
FROM b1
