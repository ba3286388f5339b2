-- The valid readings that no later valid copy supersedes.
-- Uses: checked_readings
WITH valid AS (SELECT * FROM checked_readings WHERE reject_reason IS NULL)
SELECT point_code, kind, channel, read_at, source_code, unit, quality,
    CASE WHEN kind = 'DEBIT' THEN raw_value END AS flow,
    CASE WHEN kind = 'PRESSION' AND NOT (is_upstream OR is_downstream) THEN raw_value END AS pressure,
    CASE WHEN kind = 'PRESSION' AND is_upstream > is_downstream THEN raw_value END AS upstream_pressure,
    CASE WHEN kind = 'PRESSION' AND is_upstream < is_downstream THEN raw_value END AS downstream_pressure,
    CASE WHEN kind = 'INDEX' THEN raw_value END AS counter,
    CASE WHEN kind = 'VOLUME' THEN raw_value END AS volume,
    file_name
FROM valid r
WHERE NOT EXISTS (
    SELECT 1 FROM valid later
    WHERE later.point_code = r.point_code AND later.kind = r.kind AND later.channel = r.channel
      AND later.read_at = r.read_at AND (later.extracted_at, later.reading_id) > (r.extracted_at, r.reading_id)
)
