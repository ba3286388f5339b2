-- The consumption table.
-- Uses: billing_typed_rows, area_weights
WITH shared AS (
    SELECT t.*, e.file_name, coalesce(zone_code, 'ETAGE_INCONNU') AS zone_code,
        coalesce(weight, 1)::DECIMAL(6, 4) AS weight
    FROM billing_typed_rows t JOIN billing_export e USING (row_id) LEFT JOIN area_weights USING (area_code)
    WHERE t.contract_no IS NOT NULL AND billing_month IS NOT NULL
      AND area_code IN (SELECT unit_code FROM service_units WHERE unit_type = 'area')
)
SELECT contract_no, billing_month, zone_code, first_value(area_code) OVER arrivals AS area_code, weight,
    actual_volume, billed_volume, volume_30d, adjustment, credit, start_index, end_index, start_date, end_date, days,
    file_name
FROM shared
WINDOW arrivals AS (PARTITION BY contract_no, billing_month, zone_code ORDER BY row_id, weight)
QUALIFY lead(row_id) OVER arrivals IS NULL
