-- Mean usable pm2_5 per province and year that has one.
SELECT province_id, year, avg(pm2_5) AS pm2_5
FROM {{usable_readings}}
WHERE pm2_5 IS NOT NULL
GROUP BY ALL
