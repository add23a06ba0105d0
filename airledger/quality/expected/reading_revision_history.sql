WITH marked AS (
    SELECT *, content IS DISTINCT FROM lag(content)
               OVER (PARTITION BY province_id, date_time ORDER BY created_at, record_id) AS begins
    FROM (SELECT *, [air_quality_index, co, no, no2, o3, so2, pm2_5, nh3, pm10] AS content FROM {{feed_deliveries}})
),
numbered AS (
    SELECT *, sum(begins::INT) OVER (PARTITION BY province_id, date_time ORDER BY created_at,
               record_id)::INT AS version_no
    FROM marked
)
SELECT province_id, date_time, version_no, count(*) AS deliveries, min(created_at) AS valid_from,
       lead(min(created_at)) OVER (PARTITION BY province_id, date_time ORDER BY version_no) AS valid_to,
       max({{each_measure}})
FROM numbered
GROUP BY province_id, date_time, version_no
