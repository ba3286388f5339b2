-- The stored readings and billing rows whose point, zone or area is unlisted or not active.
-- Uses: readings_load, customer_dimension_load, billing_load, meter_anomaly_load
WITH named (table_name, column_name, code, stored_day) AS (
    SELECT 'readings', 'point_code', point_code, read_at::DATE FROM readings_load
    UNION ALL SELECT 'customers', 'area_code', area_code, NULL FROM customer_dimension_load
    UNION ALL SELECT 'consumption', 'zone_code', zone_code, billing_month FROM billing_load
    UNION ALL SELECT 'consumption', 'area_code', area_code, billing_month FROM billing_load
    UNION ALL SELECT 'anomalies', 'zone_code', zone_code, billing_month FROM meter_anomaly_load
), members (column_name, code, is_active) AS (
    SELECT 'point_code', point_code, is_active FROM measure_points
    UNION ALL SELECT 'zone_code', 'ETAGE_INCONNU', true
    UNION ALL SELECT unit_type || '_code', unit_code, first(is_active ORDER BY unit_id) FROM service_units GROUP BY 1, 2
)
SELECT table_name, column_name, code,
    CASE WHEN EXISTS (SELECT 1 FROM members m WHERE m.column_name = n.column_name AND m.code = n.code)
        THEN 'inactive' ELSE 'unlisted' END AS problem,
    count(*) AS row_count, min(stored_day) AS first_day, max(stored_day) AS last_day
FROM named n
WHERE code IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM members m WHERE m.column_name = n.column_name AND m.code = n.code AND m.is_active)
GROUP BY table_name, column_name, code
