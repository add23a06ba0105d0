-- The first place of each untrimmed province name, numbered in order.
SELECT row_number() OVER (ORDER BY row_order) AS province_id, province_name, lat, long
FROM (SELECT DISTINCT ON (changwat_e) * FROM {{named_places}} ORDER BY row_order)
