WITH means AS {{monthly_indexes}},
changes AS (
    SELECT this.*, this.mean_index - earlier.mean_index AS change
    FROM means AS this
    LEFT JOIN means AS earlier ON this.province_id = earlier.province_id AND this.month_no = earlier.month_no + 1
)
SELECT year, month, count(*) AS provinces, avg(mean_index) AS avg_air_quality_index,
       count(*) FILTER (change < 0) AS improved, count(*) FILTER (change > 0) AS worsened,
       count(*) FILTER (change = 0) AS unchanged, avg(change) AS mean_change
FROM changes
GROUP BY ALL
