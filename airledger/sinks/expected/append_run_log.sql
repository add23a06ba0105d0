WITH runs AS (
    SELECT job_name, coalesce(max(run_id), 0) + 1 AS run_id
    FROM (SELECT job_name, run_id FROM run_log UNION ALL SELECT 'first load', NULL)
    GROUP BY ALL
)
SELECT job_name, run_id, logged_at, status, config, logs FROM run_log
UNION ALL
SELECT *, '2024-06-03 12:00:00', 'start', '{"chunk_size":1500}', NULL FROM runs
UNION ALL
SELECT *, '2024-06-03 12:05:00', 'success', '{"chunk_size":1500}', 'done' FROM runs
