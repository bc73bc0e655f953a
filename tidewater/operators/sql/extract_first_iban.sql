-- Per request element: the IBAN through the first element of every nested array (DuckDB).
WITH {request_partners}
SELECT path, CAST(request_pos AS INT) AS request_pos,
       json_extract_string(req, '$.borrowerUnits[0].businessPartners[0].proposalAndContracts[0].contract.iban') AS iban
FROM r1
