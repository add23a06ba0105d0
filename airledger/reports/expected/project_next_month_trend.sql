SELECT province_id, count(*)::INT AS months, regr_slope(mean_index, month_no) AS slope_per_month,
       any_value(target) AS next_month,
       regr_intercept(mean_index, month_no - year(target) * 12 - month(target)) AS projected_index
FROM (SELECT *, (SELECT last_day(max(date_time)) + 1 FROM air_pollution) AS target FROM {{monthly_indexes}})
GROUP BY province_id
HAVING count(*) >= 3
