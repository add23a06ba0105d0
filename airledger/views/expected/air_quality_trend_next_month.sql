SELECT avg_air_quality_index AS air_quality_index, province_id, province_name, air_quality_prev_month, month, year
FROM {{monthly_summaries}}
LEFT JOIN province USING (province_id)
