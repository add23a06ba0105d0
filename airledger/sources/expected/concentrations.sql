-- One row per usable concentration.
SELECT province_id, date_time, year, month, pollutant, concentration
FROM {{usable_readings}}
UNPIVOT (concentration FOR pollutant IN (co, no, no2, o3, so2, pm2_5, nh3, pm10))
