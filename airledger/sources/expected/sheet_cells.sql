-- The population cross-tab with one row per year column.
SELECT row_order, region, province, age_group, header[2:]::INT AS year, num_population
FROM population_sheet
UNPIVOT INCLUDE NULLS (num_population FOR header IN (COLUMNS('^y[0-9]+$')))
