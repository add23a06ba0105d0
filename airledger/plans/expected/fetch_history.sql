SELECT DISTINCT ON (asking.province_id, dt) asking.province_id, dt, aqi, co, no, no2, o3, so2, pm2_5, nh3, pm10
FROM province AS asking
JOIN {{response_records}} USING (lat, long)
WHERE endpoint = 'history' AND dt BETWEEN epoch(TIMESTAMP '2023-01-01') AND epoch(TIMESTAMP '2024-06-03')
ORDER BY fetched_at DESC, response_id DESC, position DESC
