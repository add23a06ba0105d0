WITH centred AS (
    SELECT *, median(concentration) OVER (PARTITION BY province_id, year, month, pollutant) AS median_value
    FROM {{concentrations}}
),
scaled AS (
    SELECT *, median(abs(concentration - median_value)) OVER peers AS spread, count(*) OVER peers AS n
    FROM centred
    WINDOW peers AS (PARTITION BY province_id, year, month, pollutant)
)
SELECT province_id, date_time, pollutant, concentration, median_value, spread,
       (concentration - median_value) / spread AS score
FROM scaled
WHERE n >= 12 AND spread > 0 AND round(score, 6) > 10
