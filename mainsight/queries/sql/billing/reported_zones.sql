-- The zones that the billing reports show.
SELECT unit_code AS zone_code FROM service_units WHERE unit_type = 'zone' AND is_active
UNION
SELECT 'ETAGE_INCONNU'
