WITH measures AS (
    SELECT province_id, date_time, s.created_at IS NULL AS is_new, unnest(range(9)) AS place,
           unnest(['air_quality_index', 'co', 'no', 'no2', 'o3', 'so2', 'pm2_5', 'nh3', 'pm10']) AS measure,
           unnest([f.air_quality_index, f.co, f.no, f.no2, f.o3, f.so2, f.pm2_5, f.nh3, f.pm10]) AS fetched,
           unnest([
               if(isnan(x), NULL, x)
                   FOR x IN [s.air_quality_index, s.co, s.no, s.no2, s.o3, s.so2, s.pm2_5, s.nh3, s.pm10]
           ]) AS kept
    FROM {{newest_deliveries}} AS f
    LEFT JOIN air_pollution AS s USING (province_id, date_time)
),
compared AS (
    SELECT province_id, date_time, is_new,
           string_agg(measure, ',' ORDER BY place)
               FILTER (NOT is_new AND fetched IS DISTINCT FROM kept) AS changed_columns,
           (count(kept) FILTER (fetched IS NULL))::INT AS values_lost
    FROM measures
    GROUP BY ALL
)
SELECT province_id, date_time,
       CASE WHEN is_new THEN 'new' WHEN changed_columns IS NULL THEN 'unchanged' ELSE 'corrected' END AS change,
       changed_columns, values_lost
FROM compared
