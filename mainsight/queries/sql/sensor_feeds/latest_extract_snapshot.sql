-- The rows of the latest extraction.
SELECT reading_id, strftime(extracted_at, '%Y%m%d_%H%M%S') AS run_id, point_code, source_code, channel, read_at,
    coalesce(NOT isnan(raw_value), false) AS has_value, file_name
FROM sensor_readings
WHERE extracted_at >= (SELECT date_trunc('second', max(extracted_at)) FROM sensor_readings)
