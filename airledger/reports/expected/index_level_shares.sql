WITH hours AS (
    SELECT province_id, year(date_time)::INT AS year, date_trunc('hour', date_time), max(air_quality_index) AS level
    FROM air_pollution
    WHERE air_quality_index BETWEEN 1 AND 5
    GROUP BY ALL
)
SELECT province_id, province_name, year,
       sum(if(level = 1, n, 0))::INT AS hours_1, sum(if(level = 2, n, 0))::INT AS hours_2,
       sum(if(level = 3, n, 0))::INT AS hours_3, sum(if(level = 4, n, 0))::INT AS hours_4,
       sum(if(level = 5, n, 0))::INT AS hours_5, sum(if(level >= 4, n, 0)) / sum(n) AS poor_share,
       first(level ORDER BY n DESC, level DESC) AS usual_level
FROM (SELECT province_id, year, level, count(*) AS n FROM hours GROUP BY ALL)
LEFT JOIN province USING (province_id)
GROUP BY ALL
