WITH regions AS (
    SELECT province_id, first(region ORDER BY row_order) AS region
    FROM {{sheet_province_cells}}
    JOIN province USING (province_name)
    WHERE region IS NOT NULL
    GROUP BY ALL
),
means AS (
    FROM (
        SELECT province_id, year, month, avg(pm2_5) AS pm2_5
        FROM {{usable_readings}} WHERE pm2_5 IS NOT NULL GROUP BY ALL
    )
    LEFT JOIN regions USING (province_id)
    LEFT JOIN (FROM {{latest_head_counts}} WHERE isfinite(num_population) AND num_population > 0) USING (province_id)
)
SELECT level, region, year, month, count(*) AS provinces, avg(pm2_5) AS avg_pm2_5,
       coalesce(sum(num_population), 0) AS people,
       sum(pm2_5 * num_population) / sum(num_population) AS weighted_pm2_5
FROM (
    SELECT 'region' AS level, * REPLACE (coalesce(region, 'Unassigned') AS region) FROM means
    UNION ALL
    SELECT 'all', * REPLACE ('All' AS region) FROM means
)
GROUP BY ALL
