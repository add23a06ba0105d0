-- Mean index per province and month that has one.
SELECT province_id, year(date_time)::INT AS year, month(date_time)::INT AS month,
       year(date_time) * 12 + month(date_time) AS month_no,
       sum(air_quality_index)::DOUBLE / count(*) AS mean_index
FROM air_pollution
WHERE air_quality_index IS NOT NULL
GROUP BY ALL
