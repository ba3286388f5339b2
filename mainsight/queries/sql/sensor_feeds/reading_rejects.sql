-- The extracted readings that cannot load.
-- Uses: checked_readings
SELECT reading_id, reject_reason, point_code, source_code, channel, read_at,
    CASE WHEN NOT isnan(raw_value) THEN raw_value END AS raw_value, file_name
FROM checked_readings
WHERE reject_reason IS NOT NULL
