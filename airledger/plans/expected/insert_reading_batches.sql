WITH records AS (
    SELECT batch_id,
           province_id IS NULL OR dt IS NULL AS null_key,
           count(*) OVER (PARTITION BY batch_id, province_id, dt) > 1 AS repeated_key,
           EXISTS (
               FROM air_pollution AS a
               WHERE a.province_id = r.province_id AND a.date_time = make_timestamp(dt * 1000000)
           )
               AS stored_key,
           min(batch_id) OVER (PARTITION BY province_id, dt) < batch_id AS earlier_batch
    FROM (SELECT DISTINCT record_id, batch_id, province_id, dt FROM reading_feed) AS r
)
SELECT batch_id, count(*) AS records,
       CASE WHEN bool_or(null_key) THEN 'null_key'
            WHEN bool_or(repeated_key) THEN 'repeated_key'
            WHEN bool_or(stored_key) THEN 'stored_key'
            WHEN bool_or(earlier_batch) THEN 'earlier_batch'
            ELSE 'inserted' END AS outcome,
       if(outcome = 'inserted', count(*), 0) AS rows_written
FROM records
GROUP BY batch_id
