-- One profile per business partner number over all valid request documents (DuckDB).
WITH {request_partners},
pp AS (
  SELECT p1.path, rd.received_at, request_pos, unit_pos, partner_pos,
         json_extract_string(partner, '$.businessPartnerNumber') AS bpn,
         TRY_CAST(json_extract_string(partner, '$.bureauDisclosure.bureauScore') AS INT) AS score
  FROM p1 JOIN request_docs rd USING (path)),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY bpn ORDER BY received_at DESC, path DESC, request_pos,
                                                        unit_pos, partner_pos) AS rn
  FROM pp WHERE bpn IS NOT NULL)
SELECT bpn AS business_partner_number, count(DISTINCT path) AS n_documents, count(*) AS n_occurrences,
       max(received_at) AS last_received_at, max(score) FILTER (WHERE rn = 1) AS last_bureau_score
FROM ranked GROUP BY bpn
