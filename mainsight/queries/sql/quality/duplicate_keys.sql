-- How many keys of the incoming tables have how many copies.
-- Uses: billing_typed_rows
WITH keys (table_name, copies) AS (
    SELECT 'sensor_readings', count(read_at) FROM sensor_readings GROUP BY point_code, kind, channel, read_at
    UNION ALL SELECT 'scada_archive', count(read_at) FROM scada_archive GROUP BY variable_id, read_at
    UNION ALL SELECT 'billing_export', count(contract_no || billing_month) FROM billing_typed_rows
              GROUP BY contract_no, billing_month
    UNION ALL SELECT 'entry_lines', count(*) FROM entry_lines GROUP BY batch_id, type_code
)
SELECT table_name, copies, count(*) AS key_count, sum(copies - 1)::BIGINT AS surplus_rows
FROM keys
WHERE copies > 1
GROUP BY 1, 2
