WITH incoming AS (
    SELECT DISTINCT ON (province_id, year) province_id, year, num_population
    FROM {{sheet_province_cells}}
    JOIN province USING (province_name)
    WHERE age_group = 'Total'
    ORDER BY row_order DESC
)
SELECT province_id, year, if(incoming.year IS NULL, kept.num_population, incoming.num_population) AS num_population,
       kept.num_population AS previous_population,
       CASE WHEN incoming.year IS NULL THEN 'kept' WHEN kept.year IS NULL THEN 'inserted' ELSE 'updated' END AS action
FROM population AS kept
FULL JOIN incoming USING (province_id, year)
