-- Repeats the enclosing expression for the index and every pollutant.
COLUMNS('^(air_quality_index|co|no|no2|o3|so2|pm2_5|nh3|pm10)$')
