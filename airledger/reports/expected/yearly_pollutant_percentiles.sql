SELECT province_id, year, pollutant, readings, sorted[ceil(50 * readings / 100)::INT] AS p50,
       sorted[ceil(90 * readings / 100)::INT] AS p90, sorted[ceil(98 * readings / 100)::INT] AS p98,
       sorted[-1] AS highest
FROM (
    SELECT province_id, year, pollutant, count(*) AS readings, list(concentration ORDER BY concentration) AS sorted
    FROM {{concentrations}}
    GROUP BY ALL
)
