WITH distances AS (
    SELECT row_order, province_id, 2 * 6371 * asin(sqrt(least(1, greatest(0,
               pow(sin(radians(b.lat - a.lat) / 2), 2)
               + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin(radians(b.long - a.long) / 2), 2)
           )))) AS km
    FROM {{scan_gazetteer}} AS a
    JOIN province AS b ON abs(sin(radians(a.lat)) - sin(radians(b.lat))) <= 100 / 6371
    WHERE coordinate_status = 'ok'
),
nearest AS (
    SELECT *, 1 / pow(greatest(km, 1), 2) AS weight
    FROM distances
    JOIN {{yearly_pm2_5}} USING (province_id)
    WHERE km <= 100
    QUALIFY row_number() OVER (PARTITION BY row_order, year ORDER BY km, province_id) <= 3
)
SELECT row_order, year, count(*)::INT AS sources, first(province_id ORDER BY km, province_id) AS nearest_province_id,
       sum(pm2_5 * weight) / sum(weight) AS pm2_5
FROM nearest
GROUP BY ALL
