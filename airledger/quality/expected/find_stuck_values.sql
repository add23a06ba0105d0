WITH marked AS (
    SELECT *, coalesce(concentration <> lag(concentration) OVER series OR date_time > lag(date_time) OVER series
               + INTERVAL 1 HOUR, true)
                  AS begins
    FROM {{usable_readings}}
    UNPIVOT INCLUDE NULLS (concentration FOR pollutant IN (co, no, no2, o3, so2, pm2_5, nh3, pm10))
    WINDOW series AS (PARTITION BY province_id, pollutant ORDER BY date_time)
)
SELECT province_id, pollutant, min(date_time) AS first_at, max(date_time) AS last_at, count(*) AS readings,
       concentration
FROM (SELECT *, sum(begins::INT) OVER (PARTITION BY province_id, pollutant ORDER BY date_time) AS stretch FROM marked)
WHERE concentration > 0
GROUP BY province_id, pollutant, stretch, concentration
HAVING last_at >= first_at + INTERVAL 6 HOURS
