WITH listed AS (
    SELECT *, dense_rank() OVER (PARTITION BY month_no ORDER BY mean_index DESC)::INT AS priority
    FROM {{monthly_indexes}}
    QUALIFY priority <= 5
),
entries AS (
    SELECT province_id, month_no AS entered FROM listed
    EXCEPT
    SELECT province_id, month_no + 1 FROM listed
)
SELECT province_id, province_name, year, month, mean_index AS avg_air_quality_index, priority,
       min(month_no - entered + 1)::INT AS months_running
FROM listed
JOIN entries USING (province_id)
LEFT JOIN province USING (province_id)
WHERE entered <= month_no
GROUP BY ALL
