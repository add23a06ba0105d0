WITH board AS (
    SELECT DISTINCT ON (province_id) *
    FROM reading_feed
    WHERE province_id IS NOT NULL AND dt IS NOT NULL
    ORDER BY dt DESC, fetched_at DESC, record_id DESC
)
SELECT province_id, province_name, make_timestamp(dt * 1000000) AS date_time, board.main.aqi AS air_quality_index,
       components.pm2_5, fetched_at, dt < max(dt) OVER () - 24 * 3600 AS stale
FROM board
LEFT JOIN province USING (province_id)
