SELECT coalesce(year::VARCHAR, '2018-2020') AS period, pollutant, count(*) AS province_years,
       sum(num_population) AS person_years, sum(mean_value * num_population) / sum(num_population) AS exposure
FROM (SELECT province_id, year, pollutant, avg(concentration) AS mean_value FROM {{concentrations}} GROUP BY ALL)
JOIN population USING (province_id, year)
WHERE year BETWEEN 2018 AND 2020 AND isfinite(num_population) AND num_population > 0
GROUP BY GROUPING SETS ((pollutant, year), (pollutant))
