SELECT province_id, province_name, year, count(*)::INT AS months,
       first(month ORDER BY mean_index DESC, month) AS worst_month, max(mean_index) AS worst_index,
       first(month ORDER BY mean_index, month) AS best_month, min(mean_index) AS best_index
FROM {{monthly_indexes}}
LEFT JOIN province USING (province_id)
GROUP BY ALL
