-- Monthly figures of each province, beside the mean index of its previous month with readings.
WITH months AS (
    SELECT province_id, year, month, year * 12 + month AS month_no, max(air_quality_index) AS highest_air_quality_index,
           avg(COLUMNS('^(air_quality_index|co|pm2_5)$')) AS "avg_\1"
    FROM {{finite_readings}}
    GROUP BY ALL
)
SELECT this.*, earlier.avg_air_quality_index AS air_quality_prev_month
FROM months AS this
ASOF LEFT JOIN months AS earlier ON this.province_id = earlier.province_id AND this.month_no > earlier.month_no
