WITH incoming AS (
    SELECT DISTINCT ON (lat, long) *
    FROM {{gazetteer_provinces}}
    WHERE lat IS NOT NULL AND long IS NOT NULL
    ORDER BY province_id DESC
),
merged AS (
    SELECT lat, long, coalesce(incoming.province_id, kept.province_id) AS province_id,
           if(incoming.province_id IS NULL, kept.province_name, incoming.province_name) AS province_name,
           kept.province_id AS previous_id,
           CASE WHEN incoming.province_id IS NULL THEN 'kept'
                WHEN kept.province_id IS NULL THEN 'inserted'
                ELSE 'updated' END AS action
    FROM province AS kept
    FULL JOIN incoming USING (lat, long)
)
SELECT *, count(*) OVER (PARTITION BY province_id) > 1 AS id_shared
FROM merged
