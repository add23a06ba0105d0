WITH by_pollutant AS (
    SELECT province_id, year, month,
           map_from_entries(list((pollutant, place))) AS places,
           map_from_entries(list((pollutant, total::DOUBLE))) AS totals
    FROM {{ranked_monthly_totals}}
    GROUP BY ALL
)
SELECT province_id, province_name,
       places['co'] AS rank_co, totals['co'] AS total_co, places['no'] AS rank_no, totals['no'] AS total_no,
       places['no2'] AS rank_no2, totals['no2'] AS total_no2, places['o3'] AS rank_o3, totals['o3'] AS total_o3,
       places['so2'] AS rank_so2, totals['so2'] AS total_so2, places['pm2_5'] AS rank_pm2_5,
       totals['pm2_5'] AS total_pm2_5,
       places['nh3'] AS rank_nh3, totals['nh3'] AS total_nh3, places['pm10'] AS rank_pm10, totals['pm10'] AS total_pm10,
       year, month
FROM by_pollutant
LEFT JOIN province USING (province_id)
