-- One row per request document: ids, requests, partners, corrupt flag (DuckDB).
WITH {request_partners},
np AS (SELECT path, count(*) AS n FROM p1 GROUP BY path)
SELECT rd.path,
       CASE WHEN json_valid(rd.body) THEN json_extract_string(rd.body, '$.applicationId') END AS application_id,
       CASE WHEN json_valid(rd.body) THEN json_extract_string(rd.body, '$.bulkRequestNumber') END AS bulk_request_number,
       CASE WHEN json_valid(rd.body) AND json_type(json_extract(rd.body, '$.requests')) = 'ARRAY'
            THEN CAST(json_array_length(json_extract(rd.body, '$.requests')) AS INT) END AS n_requests,
       CASE WHEN json_valid(rd.body) THEN CAST(coalesce(np.n, 0) AS INT) END AS n_partners,
       NOT json_valid(rd.body) AS is_corrupt
FROM request_docs rd LEFT JOIN np USING (path)
