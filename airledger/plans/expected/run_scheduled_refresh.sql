WITH incoming AS (
    FROM {{newest_response_readings}}
    SEMI JOIN province USING (province_id)
    WHERE date_time BETWEEN TIMESTAMP '2023-01-01' AND TIMESTAMP '2024-06-03'
),
merged AS (
    SELECT province_id, date_time, kept.created_at IS NOT NULL AS was_stored,
           incoming.created_at IS NOT NULL AS is_loaded,
           if(is_loaded, incoming.air_quality_index, kept.air_quality_index) AS air_quality_index,
           if(is_loaded, incoming.pm2_5, kept.pm2_5) AS pm2_5
    FROM air_pollution AS kept
    FULL JOIN incoming USING (province_id, date_time)
)
SELECT province_id, year(date_time)::INT AS year, month(date_time)::INT AS month, count(*) AS readings,
       count(*) FILTER (NOT was_stored) AS inserted, count(*) FILTER (was_stored AND is_loaded) AS updated,
       avg(air_quality_index) AS avg_air_quality_index, avg(pm2_5) FILTER (isfinite(pm2_5)) AS avg_pm2_5
FROM merged
GROUP BY ALL
