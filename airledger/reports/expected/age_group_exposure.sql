WITH cells AS (
    SELECT DISTINCT ON (province_id, age_group, year) *
    FROM {{sheet_province_cells}}
    JOIN (SELECT province_name, min(province_id) AS province_id FROM province GROUP BY ALL) USING (province_name)
    WHERE lower(trim(age_group, ' ')) <> 'total'
    ORDER BY row_order DESC
)
SELECT age_group, year, sum(num_population) AS people, sum(pm2_5 * num_population) / sum(num_population) AS exposure,
       sum(if(round(pm2_5, 6) > 25, num_population, 0)) AS people_over_limit
FROM cells
JOIN {{yearly_pm2_5}} USING (province_id, year)
WHERE isfinite(num_population) AND num_population > 0
GROUP BY ALL
