WITH hours AS (SELECT province_id, hour_start, pm2_5 FROM {{hourly_values}} WHERE pm2_5 IS NOT NULL)
SELECT own.province_id, neighbour_id, lag_hours, count(*) AS pairs,
       if(min(own.pm2_5) < max(own.pm2_5) AND min(later.pm2_5) < max(later.pm2_5), corr(own.pm2_5, later.pm2_5), NULL)
           AS correlation
FROM (SELECT *, unnest([0, 3, 6]) AS lag_hours FROM hours JOIN {{neighbouring_provinces}} USING (province_id)) AS own
JOIN hours AS later ON later.province_id = neighbour_id AND later.hour_start = own.hour_start + to_hours(lag_hours)
GROUP BY ALL
HAVING count(*) >= 24
