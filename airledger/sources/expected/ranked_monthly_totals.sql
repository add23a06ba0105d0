-- Each pollutant's exact total per province and month, and its dense rank in the month.
SELECT province_id, year, month, pollutant, sum(concentration::DECIMAL(38, 9)) AS total,
       dense_rank() OVER (PARTITION BY year, month, pollutant ORDER BY total DESC NULLS FIRST) AS place
FROM {{finite_readings}}
UNPIVOT INCLUDE NULLS (concentration FOR pollutant IN (co, no, no2, o3, so2, pm2_5, nh3, pm10))
GROUP BY province_id, year, month, pollutant
