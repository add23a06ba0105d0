-- Stored readings with their year and month, and with NaN and infinities as nulls.
SELECT province_id, date_time, year(date_time)::INT AS year, month(date_time)::INT AS month, air_quality_index,
       if(isfinite({{each_pollutant}}), {{each_pollutant}}, NULL)
FROM air_pollution
