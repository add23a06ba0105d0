WITH checks(check_name, checked, violations) AS (
    SELECT 'name_missing', count(*), count(*) FILTER (province_name IS NULL OR province_name = '') FROM province
    UNION ALL
    SELECT 'name_repeated', count(*), count(*) FILTER (namesakes > 1)
    FROM (SELECT count(province_name) OVER (PARTITION BY province_name) AS namesakes FROM province)
    UNION ALL
    SELECT 'coordinate_out_of_range', count(*), count(*) FILTER (abs(lat) > 90 OR abs(long) > 180) FROM province
    UNION ALL
    SELECT 'latest_population_missing', count(*),
           count(*) FILTER (province_id NOT IN (SELECT province_id FROM {{latest_head_counts}}))
    FROM province
    UNION ALL
    SELECT 'readings_missing', count(*), count(*) FILTER (province_id NOT IN (SELECT province_id FROM air_pollution))
    FROM province
    UNION ALL
    SELECT 'population_invalid', count(*), count(*) FILTER (coalesce(isnan(num_population) OR num_population < 0, true))
    FROM population
    UNION ALL
    SELECT 'population_unknown_province', count(*),
           count(*) FILTER (province_id NOT IN (SELECT province_id FROM province))
    FROM population
    UNION ALL
    SELECT 'reading_unknown_province', count(*), count(*) FILTER (province_id NOT IN (SELECT province_id FROM province))
    FROM air_pollution
)
SELECT *, checked > 0 AND violations = 0 AS passed FROM checks
