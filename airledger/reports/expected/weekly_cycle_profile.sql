SELECT province_id, pollutant, isodow(date_time) >= 6 AS weekend, hour(date_time)::INT AS hour_of_day,
       count(*) AS readings,
       avg(concentration) AS mean_value, avg(concentration) / nullif(max(overall_mean), 0) AS relative_level
FROM (SELECT *, avg(concentration) OVER (PARTITION BY province_id, pollutant) AS overall_mean FROM {{concentrations}})
GROUP BY ALL
