-- Mean concentrations per head. The latest population year serves every month, and provinces
-- without a row in that year are left out. A count of zero gives nulls.
WITH head_counts AS (
    SELECT province_id, nanvl(num_population, NULL) AS total_population
    FROM population
    WHERE year = (SELECT max(year) FROM population)
)
SELECT province_id, total_population, year, month,
       try_divide(avg_co, total_population) AS avg_co,
       try_divide(avg_no, total_population) AS avg_no,
       try_divide(avg_no2, total_population) AS avg_no2,
       try_divide(avg_o3, total_population) AS avg_o3,
       try_divide(avg_so2, total_population) AS avg_so2,
       try_divide(avg_pm2_5, total_population) AS avg_pm2_5,
       try_divide(avg_nh3, total_population) AS avg_nh3,
       try_divide(avg_pm10, total_population) AS avg_pm10
FROM monthly_rollup
JOIN head_counts USING (province_id)
ORDER BY year, month, province_id
