-- The cross-tab's cells for provinces, as opposed to regions, with the cleaned name.
SELECT *, regexp_replace(replace(province, ' Province', ''), '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '',
           'g') AS province_name
FROM {{sheet_cells}}
WHERE province IS NOT NULL AND province NOT IN (SELECT region FROM population_sheet WHERE region IS NOT NULL)
