-- Mean index and concentrations per province and month. An unknown province has no name but still counts.
SELECT province_id, province_name, year, month, avg_air_quality_index,
       avg_co, avg_no, avg_no2, avg_o3, avg_so2, avg_pm2_5, avg_nh3, avg_pm10
FROM monthly_rollup
LEFT JOIN province USING (province_id)
ORDER BY year, month, province_id
