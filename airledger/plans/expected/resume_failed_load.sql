WITH loaded AS (SELECT DISTINCT created_at::DATE AS fetch_day, province_id, date_time FROM {{feed_deliveries}}),
judged AS (
    SELECT fetch_day, created_at IS NULL
               AND fetch_day = min(fetch_day) OVER (PARTITION BY province_id, date_time) AS is_new
    FROM loaded
    LEFT JOIN air_pollution USING (province_id, date_time)
),
chunks AS (
    SELECT fetch_day, count(*) FILTER (is_new) AS inserted, count(*) FILTER (NOT is_new) AS updated
    FROM judged GROUP BY ALL
)
SELECT fetch_day, if(row_number() OVER (ORDER BY fetch_day) <= count(*) OVER () // 2, 1, 2)::BIGINT AS run_id, inserted,
       updated,
       (sum(inserted) OVER (ORDER BY fetch_day) + (SELECT count(*) FROM air_pollution))::BIGINT AS rows_after
FROM chunks
