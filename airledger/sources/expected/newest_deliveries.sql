-- The newest feed record of each reading.
SELECT * EXCLUDE (record_id)
FROM {{feed_deliveries}}
QUALIFY row_number() OVER (PARTITION BY province_id, date_time ORDER BY created_at DESC, record_id DESC) = 1
