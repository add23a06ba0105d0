WITH days AS (
    SELECT province_id, hour_start::DATE AS reading_day, count(*)::INT AS hours_covered,
           avg({{each_pollutant}}) AS "avg_\1", max(highest_index) AS highest_air_quality_index
    FROM {{hourly_values}}
    GROUP BY ALL
),
peaks AS (
    SELECT DISTINCT ON (province_id, reading_day) province_id, date_time::DATE AS reading_day, pm2_5 AS peak_pm2_5,
           date_time AS peak_at
    FROM {{usable_readings}}
    WHERE pm2_5 IS NOT NULL
    ORDER BY pm2_5 DESC, date_time
)
FROM days LEFT JOIN peaks USING (province_id, reading_day)
