SELECT * EXCLUDE (fetched_at) FROM {{response_readings}}
