-- Stored readings in which only finite, non-negative concentrations are left.
SELECT province_id, date_time, year, month, air_quality_index,
       if({{each_pollutant}} >= 0, {{each_pollutant}}, NULL)
FROM {{finite_readings}}
