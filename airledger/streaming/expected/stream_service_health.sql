SELECT date_trunc('hour', fetched_at) AS hour_start, endpoint, count(*) AS responses, count(elements) AS ok,
       count(*) FILTER (status_code = 200 AND elements IS NULL) AS malformed,
       count(*) FILTER (status_code IS NULL OR status_code IN (502, 503, 504)) AS retryable,
       count(*) FILTER (status_code NOT IN (200, 502, 503, 504)) AS refused,
       coalesce(sum(len(elements)), 0)::BIGINT AS records
FROM {{response_lists}}
GROUP BY ALL
