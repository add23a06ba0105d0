-- Dense rank of each pollutant's total within the month: largest first, null totals ahead of all.
--
-- One window per month would pass every province through a single task. Totals are instead cut into
-- bands about 6 per cent wide, each band is ranked by itself, and the places in higher bands are added.
WITH banded AS (
    SELECT province_id, year, month, pollutant, total, exact,
           coalesce(sign(total) * ceil(16 * log1p(abs(total))), double('Infinity')) AS band,
           -- Null and zero totals are common and each have a band of ties to themselves, which can be split freely.
           if(total <> 0, NULL, province_id) AS tie_salt
    FROM (
        SELECT province_id, year, month,
               total_co, total_no, total_no2, total_o3, total_so2, total_pm2_5, total_nh3, total_pm10,
               exact_co, exact_no, exact_no2, exact_o3, exact_so2, exact_pm2_5, exact_nh3, exact_pm10
        FROM monthly_rollup
    )
    UNPIVOT INCLUDE NULLS ((total, exact) FOR pollutant IN (
        (total_co, exact_co) AS co, (total_no, exact_no) AS no, (total_no2, exact_no2) AS no2,
        (total_o3, exact_o3) AS o3, (total_so2, exact_so2) AS so2, (total_pm2_5, exact_pm2_5) AS pm2_5,
        (total_nh3, exact_nh3) AS nh3, (total_pm10, exact_pm10) AS pm10
    ))
),
placed AS (
    -- The double orders totals too large for a decimal, and the decimal those that round to one double.
    SELECT *,
           dense_rank() OVER (PARTITION BY year, month, pollutant, band, tie_salt ORDER BY total DESC, exact DESC) AS place
    FROM banded
),
bands AS (
    SELECT year, month, pollutant, band,
           sum(max(place)) OVER (PARTITION BY year, month, pollutant ORDER BY band DESC) - max(place) AS places_ahead
    FROM placed
    GROUP BY year, month, pollutant, band
),
ranked AS (
    SELECT province_id,
           max(if(pollutant = 'co', rank, NULL)) AS rank_co, max(if(pollutant = 'co', total, NULL)) AS total_co,
           max(if(pollutant = 'no', rank, NULL)) AS rank_no, max(if(pollutant = 'no', total, NULL)) AS total_no,
           max(if(pollutant = 'no2', rank, NULL)) AS rank_no2, max(if(pollutant = 'no2', total, NULL)) AS total_no2,
           max(if(pollutant = 'o3', rank, NULL)) AS rank_o3, max(if(pollutant = 'o3', total, NULL)) AS total_o3,
           max(if(pollutant = 'so2', rank, NULL)) AS rank_so2, max(if(pollutant = 'so2', total, NULL)) AS total_so2,
           max(if(pollutant = 'pm2_5', rank, NULL)) AS rank_pm2_5,
           max(if(pollutant = 'pm2_5', total, NULL)) AS total_pm2_5,
           max(if(pollutant = 'nh3', rank, NULL)) AS rank_nh3, max(if(pollutant = 'nh3', total, NULL)) AS total_nh3,
           max(if(pollutant = 'pm10', rank, NULL)) AS rank_pm10, max(if(pollutant = 'pm10', total, NULL)) AS total_pm10,
           year, month
    FROM (
        -- The calendar and the logarithm bound the number of bands, however many provinces there are.
        SELECT /*+ BROADCAST(bands) */ *, places_ahead + place AS rank
        FROM placed
        JOIN bands USING (year, month, pollutant, band)
    )
    GROUP BY province_id, year, month
)
SELECT province_id, province_name, ranked.* EXCEPT (province_id)
FROM ranked
LEFT JOIN province USING (province_id)
ORDER BY province_id, year, month
