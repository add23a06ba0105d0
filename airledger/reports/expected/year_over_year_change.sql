WITH means AS (
    SELECT province_id, pollutant, year, month, avg(concentration) AS mean_value FROM {{concentrations}} GROUP BY ALL
),
compared AS (
    SELECT this.*, max(earlier.mean_value) FILTER (earlier.year = this.year - 1) AS previous_year_value,
           count(earlier.year)::INT AS norm_years, avg(earlier.mean_value) AS seasonal_norm
    FROM means AS this
    LEFT JOIN means AS earlier
      ON this.province_id = earlier.province_id AND this.pollutant = earlier.pollutant
     AND this.month = earlier.month AND this.year > earlier.year
    GROUP BY ALL
)
SELECT province_id, pollutant, year, month, mean_value,
       previous_year_value, mean_value / nullif(previous_year_value, 0) AS year_ratio,
       norm_years, seasonal_norm, mean_value / nullif(seasonal_norm, 0) AS norm_ratio
FROM compared
