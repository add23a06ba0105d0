SELECT province_id, province_name, year, month,
       avg({{each_measure}}) AS "avg_\1"
FROM {{finite_readings}}
LEFT JOIN province USING (province_id)
GROUP BY ALL
