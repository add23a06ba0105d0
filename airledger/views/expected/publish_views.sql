SELECT province_id, province_name, year, month, avg_air_quality_index, highest_air_quality_index,
       air_quality_prev_month,
       avg_pm2_5, avg_pm2_5 / nullif(if(isnan(num_population), NULL, num_population), 0) AS pm2_5_per_head
FROM {{monthly_summaries}}
LEFT JOIN province USING (province_id)
LEFT JOIN {{latest_head_counts}} USING (province_id)
