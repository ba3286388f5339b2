-- The logger readings as they are stored.
-- Uses: logger_winners
SELECT point_code, channel, read_at, kind, source_code, unit, quality,
    CASE WHEN kind = 'DEBIT' THEN raw_value END AS flow,
    CASE WHEN kind = 'PRESSION' AND NOT (is_upstream OR is_downstream) THEN raw_value END AS pressure,
    CASE WHEN kind = 'PRESSION' AND is_upstream > is_downstream THEN raw_value END AS upstream_pressure,
    CASE WHEN kind = 'PRESSION' AND is_upstream < is_downstream THEN raw_value END AS downstream_pressure,
    CASE WHEN kind = 'INDEX' THEN raw_value END AS counter,
    CASE WHEN kind = 'VOLUME' THEN raw_value END AS volume,
    file_path
FROM logger_winners
