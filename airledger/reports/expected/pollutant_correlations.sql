WITH cells AS (
    SELECT province_id, date_time, unnest(range(8)) AS place,
           unnest(['co', 'no', 'no2', 'o3', 'so2', 'pm2_5', 'nh3', 'pm10']) AS pollutant,
           unnest([co, no, no2, o3, so2, pm2_5, nh3, pm10]) AS level
    FROM {{usable_readings}}
),
pairs AS (
    SELECT province_id, a.pollutant AS pollutant_a, b.pollutant AS pollutant_b,
           a.level + 0 * b.level AS x, b.level + 0 * a.level AS y
    FROM cells AS a
    JOIN cells AS b USING (province_id, date_time)
    WHERE a.place < b.place
)
SELECT province_id, pollutant_a, pollutant_b, count(x) AS readings,
       if(count(x) >= 3 AND min(x) < max(x) AND min(y) < max(y), corr(x, y), NULL) AS correlation
FROM pairs
GROUP BY ALL
