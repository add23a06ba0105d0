WITH reports AS (
    SELECT province_id, date_time, max(air_quality_index) AS peak_index,
           coalesce(date_time >= lag(date_time) OVER (PARTITION BY province_id ORDER BY date_time) + INTERVAL 3 HOURS,
               true) AS begins
    FROM {{feed_deliveries}}
    WHERE air_quality_index >= 4
    GROUP BY province_id, date_time
)
SELECT province_id, min(date_time) AS first_at, max(date_time) AS last_at, count(*) AS reports,
       max(peak_index) AS peak_index
FROM (SELECT *, sum(begins::INT) OVER (PARTITION BY province_id ORDER BY date_time) AS episode FROM reports)
GROUP BY province_id, episode
