SELECT province_id, total_population, year, month,
       avg({{each_pollutant}}) / nullif(total_population, 0) AS "avg_\1"
FROM {{finite_readings}}
JOIN (
    SELECT province_id, if(isnan(num_population), NULL, num_population) AS total_population FROM {{latest_head_counts}}
) USING (province_id)
GROUP BY province_id, total_population, year, month
