-- Repeats the enclosing expression for every pollutant.
COLUMNS('^(co|no|no2|o3|so2|pm2_5|nh3|pm10)$')
