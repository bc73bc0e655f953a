-- One row per proposal-and-contract element with partner, vehicle and decision fields (DuckDB).
WITH {request_partners},
c AS (SELECT path, request_pos, unit_pos, partner_pos, partner,
             CAST(json_extract(partner, '$.proposalAndContracts') AS JSON[]) AS pacs FROM p1),
c1 AS (
  SELECT path, request_pos, unit_pos, partner_pos, partner, g.i AS proposal_pos, pacs[g.i + 1] AS pac
  FROM c, LATERAL (SELECT unnest(generate_series(0, len(pacs) - 1)) AS i) g WHERE pacs IS NOT NULL)
SELECT path, CAST(request_pos AS INT) AS request_pos, CAST(unit_pos AS INT) AS unit_pos,
       CAST(partner_pos AS INT) AS partner_pos, CAST(proposal_pos AS INT) AS proposal_pos,
       json_extract_string(partner, '$.businessPartnerNumber') AS business_partner_number,
       json_extract_string(pac, '$.contract.contractNumber') AS contract_number,
       json_extract_string(pac, '$.contract.productCode') AS product_code,
       TRY_CAST(json_extract_string(pac, '$.contract.eadAmount') AS DOUBLE) AS ead_amount,
       json_extract_string(pac, '$.contract.iban') AS iban,
       TRY_CAST(json_extract_string(pac, '$.vehicle.purchasePriceNetAmount') AS DOUBLE) AS purchase_price,
       json_extract_string(pac, '$.historicalCreditDecision.creditDecision') AS credit_decision
FROM c1
