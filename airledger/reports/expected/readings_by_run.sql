WITH starts AS (
    SELECT job_name, run_id, logged_time,
           try_cast(unnest(json_extract(if(json_valid(config), config, NULL),
               '$.province_ids[*]')) AS BIGINT) AS covered_id
    FROM {{timed_log_rows}}
    WHERE status = 'start'
),
traced AS (
    SELECT DISTINCT ON (province_id, date_time) province_id, date_time, job_name, run_id
    FROM air_pollution
    LEFT JOIN starts ON covered_id = province_id AND logged_time BETWEEN created_at - INTERVAL 1800 SECONDS
        AND created_at
    ORDER BY logged_time DESC, run_id DESC, job_name DESC
)
SELECT job_name, run_id, count(*) AS readings, count(DISTINCT province_id) AS provinces,
       min(date_time) AS first_reading, max(date_time) AS last_reading,
       (SELECT bool_or(status = 'fail')
           FROM run_log AS r WHERE r.job_name = traced.job_name AND r.run_id = traced.run_id) AS failed
FROM traced
GROUP BY job_name, run_id
