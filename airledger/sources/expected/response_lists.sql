-- Distinct responses, with the list of each good and well-formed one.
SELECT * EXCLUDE (document), if(json_type(document, '$.list') = 'ARRAY', json_extract(document, '$.list[*]'),
           NULL) AS elements
FROM (
    SELECT DISTINCT * EXCLUDE (body), if(status_code = 200 AND json_valid(body), body, NULL) AS document
    FROM api_responses
)
