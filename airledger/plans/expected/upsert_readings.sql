FROM {{readings_after_feed}}
