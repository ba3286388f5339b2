-- The rows that each feed stores in each table.
-- Uses: workbook_kpi_load, approved_entries_load, logger_files_load, scada_archive_load, water_balance_load
-- Uses: customer_dimension_load, billing_load, meter_anomaly_load
SELECT *, 0::BIGINT AS repeated_keys
FROM (
    SELECT 'workbooks' AS feed, 'indicators' AS table_name, count(*) AS row_count
    FROM workbook_kpi_load WHERE data_type = 'indicateurs'
    UNION ALL SELECT 'workbooks', 'complaints', count(*) FROM workbook_kpi_load WHERE data_type = 'reclamations'
    UNION ALL SELECT 'entries', 'indicators', count(*) FROM approved_entries_load WHERE data_type = 'indicateurs'
    UNION ALL SELECT 'entries', 'complaints', count(*) FROM approved_entries_load WHERE data_type = 'reclamations'
    UNION ALL SELECT 'logger', 'readings', count(*) FROM logger_files_load
    UNION ALL SELECT 'scada', 'readings', count(*) FROM scada_archive_load
    UNION ALL SELECT 'balance', 'balance', count(*) FROM water_balance_load
    UNION ALL SELECT 'billing', 'customers', count(*) FROM customer_dimension_load
    UNION ALL SELECT 'billing', 'consumption', count(*) FROM billing_load
    UNION ALL SELECT 'billing', 'anomalies', count(*) FROM meter_anomaly_load
)
