-- Both folded names of every sector.
SELECT unit_id, unit_code AS sector_code,
    strip_accents(lower(trim(regexp_replace(name, '[\s\pZ]+', ' ', 'g')))) AS spelling
FROM (SELECT *, unnest([unit_name, second_name]) AS name FROM service_units WHERE unit_type = 'sector')
WHERE name IS NOT NULL
