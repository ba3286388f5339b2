-- The zone that each squeezed alias names.
SELECT lower(trim(regexp_replace(alias, '[\s\pZ]+', ' ', 'g'))) AS spelling, min(unit_code) AS zone_code
FROM (SELECT unit_code, unnest(aliases) AS alias FROM service_units WHERE unit_type = 'zone')
GROUP BY 1
