SELECT row_order, year, province_id, province_name, num_population
FROM {{sheet_province_cells}}
LEFT JOIN province USING (province_name)
WHERE age_group = 'Total'
