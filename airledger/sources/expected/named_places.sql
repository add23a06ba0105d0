-- Typed gazetteer rows with the trimmed name of their province.
SELECT *, regexp_replace(changwat_e, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g') AS province_name
FROM {{scan_gazetteer}}
