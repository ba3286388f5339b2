-- The sectors after their length sheet.
-- Uses: sheet_records
WITH matched AS (
    SELECT sheet_order, cells['Linéaire (m)'].number AS metres, min(unit_id) AS unit_id
    FROM sheet_records
    JOIN (SELECT unit_id, unnest([unit_name, second_name]) AS name FROM service_units WHERE unit_type = 'sector')
        ON cells['NOM_SEC_HY'].folded = strip_accents(lower(trim(regexp_replace(name, '[\s\pZ]+', ' ', 'g'))))
    WHERE feed = 'sector_lengths' AND cells['NOM_SEC_HY'].text IS NOT NULL GROUP BY 1, 2
), listed AS (SELECT unit_id, arg_max(metres, sheet_order) AS metres FROM matched GROUP BY 1)
SELECT unit_code AS sector_code, unit_name AS sector_name, coalesce(metres / 1000, length_km) AS length_km,
    metres IS NOT NULL AS was_updated, is_active
FROM service_units LEFT JOIN listed USING (unit_id)
WHERE unit_type = 'sector'
