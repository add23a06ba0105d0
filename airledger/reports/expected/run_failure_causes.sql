SELECT if(marker > 0, regexp_replace(split_part(substr(logs, marker + 11), chr(10), 1), '[0-9]+', '#', 'g'),
           'unknown') AS cause,
       count(*) AS failures, count(DISTINCT job_name) AS jobs, min(logged_at) AS first_logged_at,
       max(logged_at) AS last_logged_at
FROM (SELECT *, strpos(logs, ' - ERROR - ') AS marker FROM run_log WHERE status = 'fail')
GROUP BY ALL
