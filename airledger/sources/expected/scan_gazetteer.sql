WITH cells AS (
    SELECT row_order, [
        if(cell IN ('', 'NA', 'N/A', 'NaN', 'NULL', 'null'), NULL, cell)
            FOR cell IN [tambon_e, amphoe_e, changwat_e, lat, long]
    ] AS texts
    FROM gazetteer
),
parsed AS (
    SELECT *, [
        if(regexp_full_match(cell, '[-+0-9.eE ]+') AND isfinite(try_cast(cell AS DOUBLE)), try_cast(cell AS DOUBLE),
            NULL)
        FOR cell IN texts
    ] AS numbers
    FROM cells
    WHERE list_count(texts) > 0
)
SELECT row_order, texts[1] AS tambon_e, texts[2] AS amphoe_e, texts[3] AS changwat_e, numbers[4] AS lat,
       numbers[5] AS long,
       CASE WHEN list_count(numbers[4:5]) < list_count(texts[4:5]) THEN 'invalid'
            WHEN lat IS NULL OR long IS NULL THEN 'missing'
            WHEN abs(lat) > 90 OR abs(long) > 180 THEN 'out_of_range'
            ELSE 'ok' END AS coordinate_status
FROM parsed
