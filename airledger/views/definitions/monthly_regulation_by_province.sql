-- Mean, highest and lowest index per province and month.
SELECT province_id, province_name, year, month,
       avg_air_quality_index, highest_air_quality_index, lowest_air_quality_index
FROM monthly_rollup
LEFT JOIN province USING (province_id)
ORDER BY province_id, year, month
