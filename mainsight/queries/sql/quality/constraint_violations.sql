-- The rows that break each rule of the warehouse.
WITH checks (rule_name, is_broken) AS (
    SELECT 'reading_time', read_at IS NULL FROM sensor_readings
    UNION ALL SELECT 'reading_calendar', year(read_at) NOT BETWEEN 2020 AND 2030 FROM sensor_readings
    UNION ALL SELECT 'reading_point', point_code NOT IN (SELECT point_code FROM measure_points) FROM sensor_readings
    UNION ALL SELECT 'reading_source', coalesce(source_code, '') NOT IN ('PMAC_LIVE', 'PMAC_ARCHIVE', 'PCWIN')
              FROM sensor_readings
    UNION ALL SELECT 'archive_variable', variable_id NOT IN (SELECT variable_id FROM scada_variables) FROM scada_archive
    UNION ALL SELECT 'address_length', length(regexp_replace(address, '^[\s\pZ]+|[\s\pZ]+$', '', 'g')) > 500
              FROM billing_export
    UNION ALL SELECT 'batch_centre', centre_id NOT IN (SELECT unit_id FROM service_units WHERE unit_type = 'centre')
              FROM entry_batches
    UNION ALL SELECT 'line_batch', batch_id NOT IN (SELECT batch_id FROM entry_batches) FROM entry_lines
    UNION ALL SELECT 'line_type',
                  type_code NOT IN (SELECT code FROM code_lists WHERE list_name IN ('indicator', 'complaint'))
              FROM entry_lines
    UNION ALL SELECT 'line_state',
                  line_state NOT SIMILAR TO 'brouillon|soumis|(valide|rejete)_(dp|regional)|modif_(admin|agent)_dp'
              FROM entry_lines
)
SELECT rule_name, count(*) AS checked_rows, count(*) FILTER (is_broken) AS violations FROM checks GROUP BY 1
