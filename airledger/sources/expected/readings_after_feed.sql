-- The stored readings once the feed is upserted, with NaN as null.
WITH incoming AS {{newest_deliveries}}
SELECT province_id, air_quality_index,
       if(isnan({{each_pollutant}}), NULL, {{each_pollutant}}),
       date_time, created_at
FROM (FROM air_pollution ANTI JOIN incoming USING (province_id, date_time) UNION ALL BY NAME FROM incoming)
