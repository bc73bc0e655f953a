-- Requested exposure per application from its latest valid document (DuckDB).
WITH d AS (
  SELECT path, received_at, CAST(body AS JSON) AS j, json_extract_string(body, '$.applicationId') AS app
  FROM request_docs WHERE json_valid(body)),
latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY app ORDER BY received_at DESC, path DESC) AS rn
    FROM d WHERE app IS NOT NULL) WHERE rn = 1),
r AS (SELECT path, CAST(json_extract(j, '$.requests') AS JSON[]) AS reqs FROM latest),
r1 AS (SELECT path, unnest(reqs) AS req FROM r WHERE reqs IS NOT NULL),
u AS (SELECT path, CAST(json_extract(req, '$.borrowerUnits') AS JSON[]) AS units FROM r1),
u1 AS (SELECT path, unnest(units) AS unit FROM u WHERE units IS NOT NULL),
p AS (SELECT path, CAST(json_extract(unit, '$.businessPartners') AS JSON[]) AS ps FROM u1),
p1 AS (SELECT path, unnest(ps) AS partner FROM p WHERE ps IS NOT NULL),
c AS (SELECT path, CAST(json_extract(partner, '$.proposalAndContracts') AS JSON[]) AS pacs FROM p1),
c1 AS (SELECT path, unnest(pacs) AS pac FROM c WHERE pacs IS NOT NULL),
pa AS (
  SELECT path,
         count(*) FILTER (WHERE json_type(json_extract(pac, '$.contract')) = 'OBJECT') AS n_contracts,
         sum(TRY_CAST(json_extract_string(pac, '$.contract.eadAmount') AS DOUBLE)) AS ead_total,
         count(*) FILTER (WHERE json_extract_string(pac, '$.historicalCreditDecision.creditDecision') = 'DECLINED')
           AS n_declined
  FROM c1 GROUP BY path),
ua AS (
  SELECT path, sum(TRY_CAST(json_extract_string(unit, '$.borrowerUnitExposure.pipelineEADAmountBU') AS DOUBLE))
           AS pipeline_ead_total
  FROM u1 GROUP BY path)
SELECT l.app AS application_id, coalesce(pa.n_contracts, 0) AS n_contracts, pa.ead_total,
       ua.pipeline_ead_total, coalesce(pa.n_declined, 0) AS n_declined
FROM latest l LEFT JOIN pa USING (path) LEFT JOIN ua USING (path)
