WITH classed AS (
    SELECT *, CASE WHEN level IS NULL THEN 'null'
                   WHEN NOT isfinite(level) THEN 'non_finite'
                   WHEN level < 0 OR measure = 'air_quality_index' AND level NOT BETWEEN 1 AND 5 THEN 'out_of_range'
                   ELSE 'valid' END AS kind
    FROM air_pollution
    UNPIVOT INCLUDE NULLS (level FOR measure IN (air_quality_index, co, no, no2, o3, so2, pm2_5, nh3, pm10))
)
SELECT province_id, measure, count(*) AS readings, count(*) FILTER (kind = 'null') AS null_values,
       count(*) FILTER (kind = 'non_finite') AS non_finite, count(*) FILTER (kind = 'out_of_range') AS out_of_range,
       count(*) FILTER (kind = 'valid') AS valid, min(level) FILTER (kind = 'valid') AS lowest,
       max(level) FILTER (kind = 'valid') AS highest, max(date_time) FILTER (kind = 'valid') AS last_valid_at
FROM classed
GROUP BY ALL
