-- One row per entry in the zone weights of a billing area.
SELECT unit_id AS area_id, unit_code AS area_code, generate_subscripts(zone_weights, 1) AS position,
    unnest(zone_weights, recursive := true)
FROM service_units
WHERE unit_type = 'area'
