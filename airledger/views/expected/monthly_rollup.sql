SELECT province_id, year, month, count(*) AS readings, avg(air_quality_index) AS avg_air_quality_index,
       max(air_quality_index) AS highest_air_quality_index, min(air_quality_index) AS lowest_air_quality_index,
       avg({{each_pollutant}}) AS "avg_\1",
       sum({{each_pollutant}}) AS "total_\1"
FROM {{finite_readings}}
GROUP BY ALL
