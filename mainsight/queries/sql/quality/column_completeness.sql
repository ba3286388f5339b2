-- The rows that hold a value in each column of the incoming tables, per file or run.
WITH texts AS (
    SELECT 'sensor_readings' AS table_name, extracted_at::VARCHAR AS delivery, coalesce(COLUMNS(*)::VARCHAR, '')
    FROM sensor_readings
    UNION ALL BY NAME
    SELECT 'survey_readings' AS table_name, extracted_at::VARCHAR AS delivery, coalesce(COLUMNS(*)::VARCHAR, '')
    FROM survey_readings
    UNION ALL BY NAME
    SELECT 'billing_export' AS table_name, file_name AS delivery, coalesce(COLUMNS(*)::VARCHAR, '')
    FROM billing_export
    UNION ALL BY NAME
    SELECT 'workbook_cells' AS table_name, file_name AS delivery, coalesce(COLUMNS(*)::VARCHAR, '')
    FROM workbook_cells
    UNION ALL BY NAME
    SELECT 'measure_points' AS table_name, NULL AS delivery, coalesce(COLUMNS(*)::VARCHAR, '')
    FROM measure_points
    UNION ALL BY NAME
    SELECT 'landing_files' AS table_name, NULL AS delivery, coalesce(COLUMNS(*)::VARCHAR, '')
    FROM landing_files
    UNION ALL BY NAME
    SELECT 'scada_archive' AS table_name, NULL AS delivery, coalesce(COLUMNS(*)::VARCHAR, '')
    FROM scada_archive
    UNION ALL BY NAME
    SELECT 'scada_variables' AS table_name, NULL AS delivery, coalesce(COLUMNS(*)::VARCHAR, '')
    FROM scada_variables
    UNION ALL BY NAME
    SELECT 'service_units' AS table_name, NULL AS delivery, coalesce(COLUMNS(*)::VARCHAR, '')
    FROM service_units
    UNION ALL BY NAME
    SELECT 'code_lists' AS table_name, NULL AS delivery, coalesce(COLUMNS(*)::VARCHAR, '')
    FROM code_lists
    UNION ALL BY NAME
    SELECT 'entry_batches' AS table_name, NULL AS delivery, coalesce(COLUMNS(*)::VARCHAR, '')
    FROM entry_batches
    UNION ALL BY NAME
    SELECT 'entry_lines' AS table_name, NULL AS delivery, coalesce(COLUMNS(*)::VARCHAR, '')
    FROM entry_lines
    UNION ALL BY NAME
    SELECT 'app_actions' AS table_name, NULL AS delivery, coalesce(COLUMNS(*)::VARCHAR, '')
    FROM app_actions
)
SELECT table_name, delivery, column_name, count(*) AS row_count,
    count(*) FILTER (NOT regexp_full_match(written, '(?i)[\s\p{Z}]*(nan|none|nat|\[\])?[\s\p{Z}]*')) AS filled,
    100 * filled / row_count AS filled_pct
FROM (UNPIVOT texts ON COLUMNS(* EXCLUDE (table_name, delivery)) INTO NAME column_name VALUE written)
GROUP BY 1, 2, 3
