WITH cells AS (
    SELECT DISTINCT ON (province, age_group, year) *
    FROM {{sheet_cells}}
    WHERE province IS NOT NULL AND age_group IS NOT NULL
    ORDER BY row_order DESC
),
parts(check_name, province, year, part) AS (
    SELECT 'age_bands', province, year, num_population FROM cells WHERE age_group <> 'Total'
    UNION ALL
    SELECT 'provinces', region, year, num_population FROM cells WHERE age_group = 'Total' AND province <> region
)
SELECT check_name, province AS label, year, num_population AS stated, coalesce(sum(part), 0) AS summed,
       stated - summed AS difference
FROM cells
JOIN parts USING (province, year)
WHERE age_group = 'Total'
GROUP BY check_name, province, year, num_population
HAVING stated IS NULL OR abs(difference) > 0.5
