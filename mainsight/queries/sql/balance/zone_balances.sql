-- The balance rows with what is known of their zone.
-- Uses: water_balance_load
SELECT b.*, unit_name AS zone_name, category, is_active
FROM water_balance_load b JOIN service_units ON unit_type = 'zone' AND unit_code = zone_code
