WITH observed AS (SELECT province_id, hour_start, pm2_5 FROM {{hourly_values}} WHERE pm2_5 IS NOT NULL),
holes AS (
    SELECT province_id, hour_start + to_hours(unnest([1, 2, 3])) AS hour_start FROM observed
    EXCEPT
    SELECT province_id, hour_start FROM observed
)
SELECT *, false AS filled FROM observed
UNION ALL
SELECT holes.*, a.pm2_5
           + (b.pm2_5 - a.pm2_5) * epoch(holes.hour_start - a.hour_start) / epoch(b.hour_start - a.hour_start), true
FROM holes
ASOF JOIN observed AS a ON holes.province_id = a.province_id AND holes.hour_start > a.hour_start
ASOF JOIN observed AS b ON holes.province_id = b.province_id AND holes.hour_start < b.hour_start
WHERE date_diff('hour', a.hour_start, b.hour_start) <= 4
