-- Handling keys of all partners, with the single key of older documents as a list of one (DuckDB).
WITH d AS (SELECT path, TRY_CAST(body AS JSON) AS doc FROM request_docs WHERE json_valid(body)),
r AS (SELECT path, unnest(CAST(doc->'requests' AS JSON[])) AS x, generate_subscripts(CAST(doc->'requests' AS JSON[]), 1) - 1 AS request_pos FROM d),
u AS (SELECT path, request_pos, unnest(CAST(x->'borrowerUnits' AS JSON[])) AS x,
             generate_subscripts(CAST(x->'borrowerUnits' AS JSON[]), 1) - 1 AS unit_pos FROM r),
p AS (SELECT path, request_pos, unit_pos, unnest(CAST(x->'businessPartners' AS JSON[])) AS x,
             generate_subscripts(CAST(x->'businessPartners' AS JSON[]), 1) - 1 AS partner_pos FROM u),
k AS (SELECT path, request_pos, unit_pos, partner_pos,
             CASE WHEN CAST(x->'handlingKeys' AS JSON[]) IS NOT NULL THEN CAST(x->'handlingKeys' AS JSON[])
                  WHEN coalesce(x->>'handlingKey', x->>'handlingKeyDate') IS NOT NULL
                  THEN [json_object('handlingKey', x->'handlingKey', 'handlingKeyDate', x->'handlingKeyDate')] END AS keys FROM p)
SELECT path, CAST(request_pos AS INT) AS request_pos, CAST(unit_pos AS INT) AS unit_pos, CAST(partner_pos AS INT) AS partner_pos,
       CAST(i AS INT) AS key_pos, keys[i + 1]->>'handlingKey' AS handling_key, keys[i + 1]->>'handlingKeyDate' AS handling_key_date
FROM k, LATERAL (SELECT unnest(range(0, len(keys))) AS i) WHERE keys IS NOT NULL
