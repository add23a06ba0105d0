WITH RECURSIVE polluted AS (FROM {{monthly_indexes}} SEMI JOIN province USING (province_id) WHERE mean_index >= 3),
links AS MATERIALIZED (
    SELECT a.month_no, a.province_id, neighbour_id
    FROM polluted AS a
    JOIN {{neighbouring_provinces}} USING (province_id)
    JOIN polluted AS b ON b.province_id = neighbour_id AND b.month_no = a.month_no
),
reached(month_no, province_id, origin) AS (
    SELECT month_no, province_id, province_id FROM polluted
    UNION
    SELECT month_no, neighbour_id, origin
    FROM reached JOIN links USING (month_no, province_id) WHERE origin < neighbour_id
)
SELECT year, month, province_id, mean_index AS avg_air_quality_index, hotspot_id,
       count(*) OVER (PARTITION BY month_no, hotspot_id) AS hotspot_size
FROM polluted
JOIN (SELECT month_no, province_id, min(origin) AS hotspot_id FROM reached GROUP BY ALL) USING (month_no, province_id)
