WITH hours AS (
    SELECT province_id, unnest(range(TIMESTAMP '2023-01-01', TIMESTAMP '2024-06-03', INTERVAL 1 HOUR)) AS hour_start
    FROM province
), stored AS (
    SELECT province_id, date_trunc('hour', date_time) AS hour_start, pm2_5, false AS is_new FROM air_pollution
), answered AS (
    SELECT DISTINCT ON (asking.province_id, dt)
           asking.province_id, date_trunc('hour', make_timestamp(dt * 1000000)) AS hour_start, pm2_5, true AS is_new
    FROM province AS asking
    JOIN {{response_records}} USING (lat, long)
    WHERE endpoint = 'history' AND dt BETWEEN epoch(TIMESTAMP '2023-01-01') AND epoch(TIMESTAMP '2024-06-03')
    ORDER BY fetched_at DESC, response_id DESC, position DESC
), repaired AS (
    FROM stored UNION ALL FROM answered ANTI JOIN stored USING (province_id, hour_start)
)
SELECT province_id, year(hour_start)::INT AS year, month(hour_start)::INT AS month,
       (count(DISTINCT hour_start) FILTER (is_new IS NOT false))::INT AS missing_before,
       count(*) FILTER (is_new) AS inserted,
       (count(*) FILTER (is_new IS NULL))::INT AS missing_after,
       avg(pm2_5) FILTER (isfinite(pm2_5)) AS avg_pm2_5
FROM hours
LEFT JOIN repaired USING (province_id, hour_start)
GROUP BY ALL
