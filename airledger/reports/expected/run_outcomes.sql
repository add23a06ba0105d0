WITH runs AS (
    SELECT job_name, run_id, min(logged_time) FILTER (status = 'start') AS started_at,
           max(logged_time) FILTER (status <> 'start') AS ended_at,
           (epoch_us(ended_at) - epoch_us(started_at)) / 1e6 AS seconds,
           coalesce(min(status) FILTER (status <> 'start'), 'open') AS outcome,
           (count(*) FILTER (status = 'start'))::INT AS starts
    FROM {{timed_log_rows}}
    GROUP BY job_name, run_id
)
SELECT * EXCLUDE (breaks),
       (count(*) FILTER (outcome = 'fail')
           OVER (PARTITION BY job_name, breaks ORDER BY run_id))::INT AS failures_running
FROM (SELECT *, count(*) FILTER (outcome <> 'fail') OVER (PARTITION BY job_name ORDER BY run_id) AS breaks FROM runs)
