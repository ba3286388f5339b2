-- The last valid copy of each reading, once those of reset clocks stand where their first extraction puts them.
-- Uses: checked_readings, clock_fault_repair
WITH moves AS (
    SELECT reading_id, read_at AS logged_at, first_value(repaired_at) OVER (
        PARTITION BY point_code, kind, channel, read_at, raw_value ORDER BY extracted_at
    ) AS repaired_at
    FROM clock_fault_repair WHERE source_table = 'sensor_readings'
), placed AS (
    SELECT * REPLACE (if(logged_at IS NULL, read_at, repaired_at) AS read_at)
    FROM checked_readings LEFT JOIN moves USING (reading_id) WHERE reject_reason IS NULL
)
SELECT DISTINCT ON (point_code, kind, channel, read_at)
    point_code, kind, channel, read_at, logged_at, source_code, raw_value, unit, quality, file_name
FROM placed WHERE read_at IS NOT NULL ORDER BY extracted_at DESC, reading_id DESC
