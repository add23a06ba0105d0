SELECT province_id, year(date_time)::INT AS year, month(date_time)::INT AS month, count(*) AS readings,
       avg(air_quality_index) AS avg_air_quality_index,
       max(air_quality_index) AS highest_air_quality_index, min(air_quality_index) AS lowest_air_quality_index,
       sum(if(isfinite({{each_pollutant}}), {{each_pollutant}}, NULL)) AS "total_\1",
       count(is_new) > 0 AS refreshed
FROM {{readings_after_feed}}
LEFT JOIN (SELECT province_id, date_time, true AS is_new FROM {{newest_deliveries}}) USING (province_id, date_time)
GROUP BY ALL
