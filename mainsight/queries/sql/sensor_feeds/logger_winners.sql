-- The valid logger readings that win their point, channel and time.
-- Uses: logger_texts, logger_file_channels, logger_file_readings
SELECT point_code, channel, read_at, kind, source_code, unit, raw_value, is_upstream, is_downstream, file_path,
    CASE WHEN raw_value NOT BETWEEN 0 AND normal AND normal IS NOT NULL THEN 'SUSPECT' ELSE 'GOOD' END AS quality
FROM logger_file_readings
JOIN logger_texts USING (file_path)
JOIN logger_file_channels USING (file_path)
LEFT JOIN (VALUES ('PRESSION', 200, 500), ('DEBIT', 5000, 50000), ('INDEX', 999999999999, 999999999999))
    AS limits (kind, normal, most) USING (kind)
WHERE abs(raw_value) <= coalesce(most, 'inf'::DOUBLE) AND point_code IN (SELECT point_code FROM measure_points)
QUALIFY row_number() OVER (
    PARTITION BY point_code, channel, read_at ORDER BY modified_at DESC, file_path DESC, line_no DESC) = 1
