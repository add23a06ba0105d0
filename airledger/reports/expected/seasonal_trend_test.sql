WITH means AS (
    SELECT province_id, pollutant, year, month, avg(concentration) AS mean_value FROM {{concentrations}} GROUP BY ALL
), changes AS (
    SELECT province_id, pollutant, later.year - earlier.year AS years_apart,
           if(abs(later.mean_value - earlier.mean_value) < 1e-9, 0, later.mean_value - earlier.mean_value) AS change
    FROM means AS earlier
    JOIN means AS later USING (province_id, pollutant, month)
    WHERE later.year > earlier.year
), scores AS (
    SELECT province_id, pollutant, count(*) AS pairs, sum(sign(change))::BIGINT AS score,
           median(change / years_apart) AS slope_per_year
    FROM changes
    GROUP BY ALL
), variances AS (
    SELECT province_id, pollutant, sum(n * (n - 1) * (2 * n + 5) / 18) AS variance
    FROM (SELECT province_id, pollutant, month, count(*) AS n FROM means GROUP BY ALL)
    GROUP BY ALL
)
SELECT scores.*, (score - sign(score)) / sqrt(variance) AS z,
       CASE WHEN z > 1.96 THEN 'rising' WHEN z < -1.96 THEN 'falling' ELSE 'none' END AS trend
FROM scores
JOIN variances USING (province_id, pollutant)
