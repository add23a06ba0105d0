-- DuckDB counts edits in bytes, so this holds for names that are ASCII once their accents are gone.
WITH misses AS (
    SELECT province_name AS sheet_name FROM {{sheet_province_cells}}
    EXCEPT
    SELECT province_name FROM province
)
SELECT DISTINCT ON (sheet_name) sheet_name, province_id, province_name,
       levenshtein(lower(strip_accents(sheet_name)), lower(strip_accents(province_name)))::INT AS distance
FROM misses
LEFT JOIN province ON levenshtein(lower(strip_accents(sheet_name)), lower(strip_accents(province_name))) <= 2
ORDER BY distance, province_id
