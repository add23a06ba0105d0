SELECT DISTINCT ON (asking.province_id, endpoint, if(endpoint = 'history', dt, NULL))
       asking.province_id, endpoint, dt, aqi, co, no, no2, o3, so2, pm2_5, nh3, pm10
FROM province AS asking
JOIN {{response_records}} USING (lat, long)
WHERE fetched_at <= TIMESTAMP '2024-06-03 12:00:00'
  AND (endpoint = 'current'
       OR endpoint = 'history' AND dt BETWEEN epoch(TIMESTAMP '2023-01-01') AND epoch(TIMESTAMP '2024-06-03 12:00:00'))
ORDER BY fetched_at DESC, response_id DESC, position DESC
