-- The customer table after a first load, which numbers the contracts in text order.
-- Uses: billing_values, billing_typed_rows
WITH latest AS (
    SELECT * FROM billing_values WHERE contract_no IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY contract_no ORDER BY end_date DESC NULLS FIRST, row_id DESC) = 1
)
SELECT l.contract_no, row_number() OVER (ORDER BY l.contract_no) AS customer_id, row_id, meter_no, customer_name,
    address, category,
    (SELECT min(unit_code) FROM service_units WHERE unit_type = 'area' AND unit_code = l.area_code) AS area_code,
    latitude, longitude, l.fitted_date, meter_age, is_large, 'ACTIF' AS status
FROM latest l JOIN billing_typed_rows USING (row_id)
