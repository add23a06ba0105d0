WITH days AS (
    SELECT province_id, hour_start::DATE AS day, year(hour_start)::INT AS year, round(avg(pm2_5), 6) > 37.5 AS is_over
    FROM {{hourly_values}}
    GROUP BY ALL
    HAVING count(pm2_5) >= 18
),
streaks AS (
    SELECT province_id, year, count(*) AS length
    FROM (
        SELECT *, day - row_number() OVER (PARTITION BY province_id ORDER BY day)::INT AS streak FROM days WHERE is_over
    )
    GROUP BY province_id, year, streak
),
years AS (
    SELECT province_id, year, count(*)::INT AS valid_days, (count(*) FILTER (is_over))::INT AS days_over
    FROM days GROUP BY ALL
)
SELECT years.*, coalesce(longest, 0)::INT AS longest_streak, num_population, days_over * num_population AS person_days
FROM years
LEFT JOIN (SELECT province_id, year, max(length) AS longest FROM streaks GROUP BY ALL) USING (province_id, year)
ASOF LEFT JOIN (FROM population WHERE isfinite(num_population) AND num_population > 0) USING (province_id, year)
