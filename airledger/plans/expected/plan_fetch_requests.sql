SELECT province_id, (date_diff('day', TIMESTAMP '2023-01-01', starts_at) // 30)::INT AS slice_no, lat, long,
       epoch(starts_at)::BIGINT AS start_epoch,
       epoch(least(starts_at + INTERVAL 30 DAYS, TIMESTAMP '2024-06-03'))::BIGINT AS end_epoch
FROM (
    SELECT *, unnest(range(TIMESTAMP '2023-01-01', TIMESTAMP '2024-06-03', INTERVAL 30 DAYS)) AS starts_at FROM province
)
