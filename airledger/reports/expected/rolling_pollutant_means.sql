SELECT province_id, hour_start,
       if(count(pm2_5) OVER last_day >= 18, avg(pm2_5) OVER last_day, NULL) AS pm2_5_24h,
       if(count(pm10) OVER last_day >= 18, avg(pm10) OVER last_day, NULL) AS pm10_24h,
       if(count(o3) OVER last_eight >= 6, avg(o3) OVER last_eight, NULL) AS o3_8h
FROM {{hourly_values}}
WINDOW last_day AS (PARTITION BY province_id ORDER BY hour_start RANGE INTERVAL 23 HOURS PRECEDING),
       last_eight AS (PARTITION BY province_id ORDER BY hour_start RANGE INTERVAL 7 HOURS PRECEDING)
