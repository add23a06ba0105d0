-- The population rows of the latest year in the table.
SELECT province_id, num_population
FROM population
QUALIFY year = max(year) OVER ()
