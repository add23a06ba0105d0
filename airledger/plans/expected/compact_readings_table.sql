WITH earlier_loads AS (
    SELECT province_id, date_time FROM {{feed_deliveries}} QUALIFY created_at::DATE < max(created_at::DATE) OVER ()
), reorganised AS (
    SELECT province_id, date_time, true AS was_there
    FROM (SELECT province_id, date_time FROM air_pollution UNION FROM earlier_loads)
)
SELECT province_id, year(date_time)::INT AS year, month(date_time)::INT AS month,
       count(was_there) AS readings_before, count(was_there) AS readings_after, count(*) AS readings,
       max(created_at) AS last_created_at, avg(pm2_5) FILTER (isfinite(pm2_5)) AS avg_pm2_5
FROM {{readings_after_feed}}
LEFT JOIN reorganised USING (province_id, date_time)
GROUP BY ALL
