-- The most frequent unknown points and areas.
-- Uses: reading_rejects, billing_values
WITH unknown (key_type, unknown_key) AS (
    SELECT 'point', point_code FROM reading_rejects WHERE reject_reason = 'point_mesure_introuvable'
    UNION ALL
    SELECT 'area', area_code FROM billing_values
    WHERE area_code IS NOT NULL AND area_code NOT IN (SELECT unit_code FROM service_units WHERE unit_type = 'area')
)
SELECT key_type, unknown_key, count(*) AS row_count,
    (row_number() OVER (PARTITION BY key_type ORDER BY count(*) DESC, unknown_key))::INTEGER AS list_position
FROM unknown
GROUP BY 1, 2
QUALIFY list_position <= CASE key_type WHEN 'point' THEN 20 ELSE 10 END
