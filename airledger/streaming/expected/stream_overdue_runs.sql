WITH events AS {{timed_log_rows}}
SELECT DISTINCT ON (s.job_name, s.run_id, s.logged_time)
       s.job_name, s.run_id, s.logged_time AS started_at, e.logged_time AS ended_at,
       coalesce(e.status, 'overdue') AS outcome
FROM events AS s
LEFT JOIN events AS e
  ON e.job_name = s.job_name AND e.run_id = s.run_id AND e.status <> 'start'
 AND e.logged_time BETWEEN s.logged_time AND s.logged_time + INTERVAL 1800 SECONDS
WHERE s.status = 'start'
ORDER BY e.logged_time, e.status
