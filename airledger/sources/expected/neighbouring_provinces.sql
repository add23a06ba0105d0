-- Different provinces at most 50 km apart, in both directions.
SELECT a.province_id, b.province_id AS neighbour_id
FROM province AS a
JOIN province AS b
  ON a.province_id <> b.province_id
 AND pow(sin(radians(b.lat - a.lat) / 2), 2)
     + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin(radians(b.long - a.long) / 2), 2)
     <= pow(sin(50 / 6371 / 2), 2)
