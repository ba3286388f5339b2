-- Each reading with the values of the last night that brought it and the source of the first.
-- Uses: checked_readings
WITH nightly AS (
    SELECT * FROM checked_readings WHERE reject_reason IS NULL
    QUALIFY reading_id = max(reading_id) OVER (PARTITION BY point_code, kind, channel, read_at, extracted_at)
)
SELECT point_code, kind, channel, read_at, first_value(source_code) OVER nights AS source_code,
    raw_value, quality, unit, file_name, extracted_at AS loaded_at
FROM nightly
WINDOW nights AS (PARTITION BY point_code, kind, channel, read_at ORDER BY extracted_at)
QUALIFY lead(extracted_at) OVER nights IS NULL
