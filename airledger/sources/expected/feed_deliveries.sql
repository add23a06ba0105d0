-- Distinct feed records that have a key, shaped like stored readings.
SELECT DISTINCT record_id, province_id, air_quality_index,
       if(isnan({{each_pollutant}}), NULL, {{each_pollutant}}),
       make_timestamp(dt * 1000000) AS date_time, fetched_at AS created_at
FROM (
    SELECT record_id, province_id, dt, fetched_at, feed.main.aqi AS air_quality_index, components.*
    FROM reading_feed AS feed
)
WHERE province_id IS NOT NULL AND dt IS NOT NULL
