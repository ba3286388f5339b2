-- The figures of both origins with their centre's name.
-- Uses: workbook_kpi_load, approved_entries_load
SELECT f.*, unit_name AS centre_name, centre_code = 'AGREG_DP' AS is_province_total
FROM (SELECT * FROM workbook_kpi_load UNION ALL BY NAME SELECT * FROM approved_entries_load) f
LEFT JOIN service_units ON unit_type = 'centre' AND unit_code = centre_code
