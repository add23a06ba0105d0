SELECT province_id, window_start, count(*) AS readings, avg(pm2_5) AS avg_pm2_5, num_population AS people
FROM (
    SELECT *, time_bucket(INTERVAL 6 HOURS, date_time) - to_hours(unnest([0, 6, 12, 18])) AS window_start
    FROM {{newest_deliveries}}
    WHERE isfinite(pm2_5) AND pm2_5 >= 0
)
LEFT JOIN {{latest_head_counts}} USING (province_id)
GROUP BY ALL
HAVING readings >= 18 AND round(avg_pm2_5, 6) > 25
