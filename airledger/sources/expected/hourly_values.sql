-- Mean usable concentrations per province and clock hour with any reading.
SELECT province_id, date_trunc('hour', date_time) AS hour_start, avg({{each_pollutant}}),
       max(air_quality_index) AS highest_index, max(pm2_5) AS highest_pm2_5
FROM {{usable_readings}}
GROUP BY ALL
