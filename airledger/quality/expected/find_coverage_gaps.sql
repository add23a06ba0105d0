WITH missing AS (
    SELECT province_id, unnest(range(TIMESTAMP '2023-01-01', TIMESTAMP '2024-06-03', INTERVAL 1 HOUR)) AS hour_start
    FROM province
    EXCEPT
    SELECT province_id, date_trunc('hour', date_time) FROM air_pollution
)
SELECT province_id, min(hour_start) AS gap_start, max(hour_start) + INTERVAL 1 HOUR AS gap_end,
       count(*)::INT AS missing_hours
FROM (
    SELECT *, hour_start - to_hours(row_number() OVER (PARTITION BY province_id ORDER BY hour_start)) AS gap
    FROM missing
)
GROUP BY province_id, gap
