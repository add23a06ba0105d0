WITH recorded AS (SELECT DISTINCT ON (request_id, attempt) * FROM {{response_lists}} ORDER BY response_id),
tries AS (
    SELECT *, coalesce(status_code IN (502, 503, 504), true) AS calls_for_retry
    FROM (SELECT DISTINCT request_id, unnest(range(1, 7)) AS attempt FROM api_responses)
    LEFT JOIN recorded USING (request_id, attempt)
)
SELECT DISTINCT ON (request_id) request_id, attempt::INT AS tries, status_code,
       CASE WHEN calls_for_retry THEN 'exhausted'
            WHEN status_code <> 200 THEN 'refused'
            WHEN elements IS NULL THEN 'malformed'
            ELSE 'ok' END AS outcome,
       len(elements)::INT AS records
FROM tries
WHERE attempt = 6 OR NOT calls_for_retry
ORDER BY attempt
