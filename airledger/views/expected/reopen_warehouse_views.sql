WITH months AS (
    SELECT province_id, year(date_time)::INT AS year, month(date_time)::INT AS month,
           avg(pm2_5) FILTER (isfinite(pm2_5)) AS avg_pm2_5, min(air_quality_index) AS lowest_air_quality_index,
           avg(air_quality_index) AS mean_index, sum(if(isfinite(pm2_5), pm2_5, NULL)::DECIMAL(38, 9)) AS total
    FROM {{readings_after_feed}}
    GROUP BY ALL
)
SELECT province_id, province_name, year, month, avg_pm2_5, lowest_air_quality_index,
       dense_rank() OVER (PARTITION BY year, month ORDER BY total DESC NULLS FIRST) AS rank_pm2_5,
       lag(mean_index) OVER (PARTITION BY province_id ORDER BY year, month) AS air_quality_prev_month,
       if(isnan(num_population), NULL, num_population) AS total_population
FROM months
LEFT JOIN province USING (province_id)
LEFT JOIN {{latest_head_counts}} USING (province_id)
