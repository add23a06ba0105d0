SELECT province_id, year(date_time)::INT AS year, month(date_time)::INT AS month, count(*) AS readings,
       avg(if(isfinite({{each_measure}}), {{each_measure}}, NULL)) AS "avg_\1"
FROM {{newest_deliveries}}
GROUP BY ALL
