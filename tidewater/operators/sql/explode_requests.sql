-- One row per business partner element with its positions (DuckDB).
WITH {request_partners}
SELECT path, CAST(request_pos AS INT) AS request_pos, CAST(unit_pos AS INT) AS unit_pos,
       CAST(partner_pos AS INT) AS partner_pos,
       json_extract_string(partner, '$.businessPartnerNumber') AS business_partner_number,
       json_extract_string(partner, '$.businessPartnerRole') AS role,
       CAST(coalesce(json_array_length(json_extract(partner, '$.proposalAndContracts')), 0) AS INT) AS n_contracts
FROM p1
