-- The newest version of each reading in the responses.
SELECT * EXCLUDE (response_id, position, fetched_at)
FROM {{response_readings}}
QUALIFY row_number() OVER (PARTITION BY province_id, date_time ORDER BY fetched_at DESC, response_id DESC,
    position DESC) = 1
