SELECT min(row_order) AS first_row, province_name, count(*) AS points, avg(lat) AS lat, avg(long) AS long
FROM {{named_places}}
WHERE changwat_e IS NOT NULL AND lat IS NOT NULL AND long IS NOT NULL
GROUP BY changwat_e, province_name
