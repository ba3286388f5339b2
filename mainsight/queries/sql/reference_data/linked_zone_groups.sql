-- The groups of zones that reach each other through shared areas.
-- Uses: area_weights
WITH RECURSIVE zones AS (SELECT unit_code AS zone_code FROM service_units WHERE unit_type = 'zone'),
shares AS (SELECT area_code, zone_code FROM area_weights SEMI JOIN zones USING (zone_code)),
reaches (zone_code, reached) AS (
    SELECT zone_code, zone_code FROM zones
    UNION
    SELECT r.zone_code, b.zone_code
    FROM reaches r JOIN shares a ON a.zone_code = r.reached JOIN shares b ON b.area_code = a.area_code
)
SELECT r.zone_code, min(reached) AS group_code, count(DISTINCT reached) AS group_zones,
    count(DISTINCT area_code) AS group_areas
FROM reaches r LEFT JOIN shares s ON s.zone_code = reached
GROUP BY 1
