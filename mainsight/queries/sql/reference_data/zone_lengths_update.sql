-- The zones after their length sheet.
-- Uses: sheet_records, zone_spellings
WITH listed AS (
    SELECT zone_code AS unit_code, arg_max(cells['Lineaire (km)'].number, sheet_order) AS metres
    FROM sheet_records JOIN zone_spellings ON spelling = cells['NOM_ETAGE'].squeezed
    WHERE feed = 'zone_lengths' GROUP BY 1
)
SELECT unit_code AS zone_code, unit_name AS zone_name, coalesce(metres / 1000, length_km) AS length_km,
    metres IS NOT NULL AS was_updated, is_active,
    category IS NOT DISTINCT FROM 'Agrégation' AS is_rollup, category IS NOT DISTINCT FROM 'Réservoir' AS is_reservoir
FROM service_units LEFT JOIN listed USING (unit_code)
WHERE unit_type = 'zone'
