WITH missing AS (
    SELECT province_id, unnest(range(TIMESTAMP '2023-01-01', TIMESTAMP '2024-06-03', INTERVAL 1 HOUR)) AS hour_start
    FROM province
    EXCEPT
    SELECT province_id, date_trunc('hour', date_time) FROM air_pollution
)
SELECT province_id, (date_diff('day', TIMESTAMP '2023-01-01', hour_start) // 30)::INT AS slice_no, lat, long,
       epoch(min(hour_start))::BIGINT AS start_epoch, epoch(max(hour_start))::BIGINT + 3599 AS end_epoch,
       count(*) AS missing_hours
FROM missing
JOIN province USING (province_id)
GROUP BY ALL
