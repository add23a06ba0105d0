SELECT province_id, province_name, year, month, avg(air_quality_index) AS avg_air_quality_index,
       max(air_quality_index) AS highest_air_quality_index, min(air_quality_index) AS lowest_air_quality_index
FROM {{finite_readings}}
LEFT JOIN province USING (province_id)
GROUP BY ALL
