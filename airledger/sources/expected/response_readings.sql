-- The records of responses that name a province, shaped like stored readings.
SELECT response_id, position, province_id, aqi AS air_quality_index, co, no, no2, o3, so2, pm2_5, nh3, pm10,
       make_timestamp(dt * 1000000) AS date_time, date_trunc('second', fetched_at) AS created_at, fetched_at
FROM {{response_records}}
WHERE province_id IS NOT NULL
