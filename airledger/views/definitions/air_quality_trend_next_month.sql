-- Each month's mean index beside that of the province's previous month with readings, however far back.
SELECT avg_air_quality_index AS air_quality_index, province_id, province_name,
       lag(avg_air_quality_index) OVER calendar AS air_quality_prev_month, month, year
FROM monthly_rollup
LEFT JOIN province USING (province_id)
WINDOW calendar AS (PARTITION BY province_id ORDER BY year, month)
ORDER BY year, month, province_id
