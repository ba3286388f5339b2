-- The typed export rows with what is derived from them.
-- Uses: billing_values
SELECT row_id, contract_no, area_code, date_trunc('month', end_date)::DATE AS billing_month, start_date, end_date,
    CASE WHEN end_date >= start_date THEN end_date - start_date END::INTEGER AS days,
    start_index, end_index, actual_volume, billed_volume, actual_volume * 30 / nullif(days, 0) AS volume_30d,
    adjustment, credit, end_code, fitted_date,
    round((DATE '2026-04-01' - fitted_date) / 365.25, 2)::DECIMAL(6, 2) AS meter_age,
    category IS NOT DISTINCT FROM 'G' AS is_large
FROM billing_values
