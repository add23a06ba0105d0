-- One row per list element with a whole-number time.
WITH listed AS (
    SELECT * EXCLUDE (elements), generate_subscripts(elements, 1)::INT - 1 AS position, unnest(elements) AS element
    FROM {{response_lists}}
),
numbers AS (
    SELECT *, [
        if(json_type(field) IN ('BIGINT', 'UBIGINT', 'DOUBLE'), try_cast(field AS DOUBLE), NULL)
        FOR field IN json_extract(element, [
            '$.dt', '$.main.aqi', '$.components.co', '$.components.no', '$.components.no2', '$.components.o3',
            '$.components.so2', '$.components.pm2_5', '$.components.nh3', '$.components.pm10'
        ])
    ] AS n
    FROM listed
)
SELECT response_id, position, province_id, lat, long, endpoint, fetched_at,
       n[1]::BIGINT AS dt, if(n[2] = floor(n[2]), n[2]::INT, NULL) AS aqi,
       n[3] AS co, n[4] AS no, n[5] AS no2, n[6] AS o3, n[7] AS so2, n[8] AS pm2_5, n[9] AS nh3, n[10] AS pm10
FROM numbers
WHERE n[1] = floor(n[1])
