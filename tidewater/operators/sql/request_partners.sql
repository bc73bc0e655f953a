-- Fragment: every businessPartners element of every valid request document, with positions (DuckDB).
d AS (SELECT path, CAST(body AS JSON) AS j FROM request_docs WHERE json_valid(body)),
r AS (SELECT path, CAST(json_extract(j, '$.requests') AS JSON[]) AS reqs FROM d),
r1 AS (
  SELECT path, g.i AS request_pos, reqs[g.i + 1] AS req
  FROM r, LATERAL (SELECT unnest(generate_series(0, len(reqs) - 1)) AS i) g WHERE reqs IS NOT NULL),
u AS (SELECT path, request_pos, CAST(json_extract(req, '$.borrowerUnits') AS JSON[]) AS units FROM r1),
u1 AS (
  SELECT path, request_pos, g.i AS unit_pos, units[g.i + 1] AS unit
  FROM u, LATERAL (SELECT unnest(generate_series(0, len(units) - 1)) AS i) g WHERE units IS NOT NULL),
p AS (SELECT path, request_pos, unit_pos, CAST(json_extract(unit, '$.businessPartners') AS JSON[]) AS ps FROM u1),
p1 AS (
  SELECT path, request_pos, unit_pos, g.i AS partner_pos, ps[g.i + 1] AS partner
  FROM p, LATERAL (SELECT unnest(generate_series(0, len(ps) - 1)) AS i) g WHERE ps IS NOT NULL)
