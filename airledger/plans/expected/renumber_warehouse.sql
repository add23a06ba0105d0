WITH edition AS (
    SELECT DISTINCT ON (lat, long) *
    FROM {{gazetteer_provinces}}
    WHERE lat IS NOT NULL AND long IS NOT NULL
    ORDER BY province_id DESC
), matches AS (
    SELECT province_id,
           (SELECT province_id FROM edition WHERE lat = stored.lat AND long = stored.long) AS place_id,
           (SELECT min(province_id) FROM edition WHERE province_name = stored.province_name) AS name_id
    FROM province AS stored
), mapping AS (
    SELECT province_id, coalesce(place_id, name_id) AS new_id,
           CASE WHEN place_id IS NOT NULL THEN 'place' WHEN name_id IS NOT NULL THEN 'name' ELSE 'none' END AS matched_by
    FROM (SELECT province_id FROM province UNION SELECT province_id FROM air_pollution
          UNION SELECT province_id FROM population)
    LEFT JOIN matches USING (province_id)
), judged AS (
    SELECT province_id, kind,
           new_id IS NOT NULL AND province_id = min(province_id) OVER (PARTITION BY kind, new_id, slot) AS moves
    FROM (SELECT province_id, 'reading' AS kind, date_time::VARCHAR AS slot FROM air_pollution
          UNION ALL SELECT province_id, 'count', year::VARCHAR FROM population)
    JOIN mapping USING (province_id)
)
SELECT province_id AS old_id, new_id, matched_by,
       count(*) FILTER (kind = 'reading' AND moves) AS readings_moved,
       count(*) FILTER (kind = 'reading' AND NOT moves) AS readings_set_aside,
       count(*) FILTER (kind = 'count' AND moves) AS population_moved,
       count(*) FILTER (kind = 'count' AND NOT moves) AS population_set_aside
FROM mapping
LEFT JOIN judged USING (province_id)
GROUP BY ALL
