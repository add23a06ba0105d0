WITH months AS {{monthly_summaries}},
controls(table_name, year, month, control) AS (
    SELECT 'monthly_avg_pollutants_by_province', year, month, avg_co FROM months
    UNION ALL
    SELECT 'monthly_regulation_by_province', year, month, highest_air_quality_index FROM months
    UNION ALL
    SELECT 'monthly_rank_pollutants_by_provinces', year, month, place
    FROM {{ranked_monthly_totals}} WHERE pollutant = 'nh3'
    UNION ALL
    SELECT 'air_quality_trend_next_month', year, month, air_quality_prev_month FROM months
    UNION ALL
    SELECT 'exposure_pollutants_by_population', year, month, if(isnan(num_population), NULL, num_population)
    FROM months JOIN {{latest_head_counts}} USING (province_id)
)
SELECT table_name, year, month, count(*) AS row_count, sum(control) AS control_total
FROM controls
GROUP BY ALL
