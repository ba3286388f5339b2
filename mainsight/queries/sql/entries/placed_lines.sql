-- The lines that have a batch and a centre.
SELECT l.* EXCLUDE (decisions), period_month, data_type, created_by, unit_name AS centre_name, province_code
FROM entry_lines l
JOIN entry_batches USING (batch_id)
JOIN service_units ON unit_id = centre_id AND unit_type = 'centre'
