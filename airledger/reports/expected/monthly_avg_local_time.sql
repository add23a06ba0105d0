SELECT province_id, year(local_time)::INT AS year, month(local_time)::INT AS month, count(*) AS readings,
       count(*) FILTER (month(local_time) <> month(date_time)) AS moved_in,
       avg(air_quality_index) AS avg_air_quality_index, avg(pm2_5) AS avg_pm2_5
FROM (SELECT * EXCLUDE (year, month), date_time + INTERVAL 7 HOURS AS local_time FROM {{finite_readings}})
GROUP BY ALL
