-- The folded aliases of provinces, types and centres.
SELECT list_name, code, strip_accents(lower(trim(regexp_replace(alias, '[\s\pZ]+', ' ', 'g')))) AS spelling
FROM (
    SELECT list_name, code, unnest(aliases) AS alias FROM code_lists
    UNION ALL
    SELECT unit_type, unit_code, unnest(aliases) FROM service_units WHERE unit_type = 'centre'
)
