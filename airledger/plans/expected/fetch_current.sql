SELECT DISTINCT ON (asking.province_id) asking.province_id, dt, aqi, co, no, no2, o3, so2, pm2_5, nh3, pm10
FROM province AS asking
JOIN {{response_records}} USING (lat, long)
WHERE endpoint = 'current'
ORDER BY fetched_at DESC, response_id DESC, position DESC
