WITH rated AS (FROM {{hourly_values}} WHERE highest_index IS NOT NULL),
episodes AS (
    SELECT province_id, min(hour_start) AS started_at, max(hour_start) + INTERVAL 1 HOUR AS ended_at,
           count(*)::INT AS duration_hours, max(highest_index) AS peak_index, max(highest_pm2_5) AS peak_pm2_5
    FROM (
        SELECT *, hour_start - to_hours(row_number() OVER (PARTITION BY province_id ORDER BY hour_start)) AS episode
        FROM rated
        WHERE highest_index >= 4
    )
    GROUP BY province_id, episode
)
SELECT *, EXISTS (FROM rated WHERE rated.province_id = episodes.province_id AND hour_start = ended_at) AS recovered
FROM episodes
WHERE duration_hours >= 3
