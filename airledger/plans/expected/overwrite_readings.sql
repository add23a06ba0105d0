FROM {{newest_deliveries}}
