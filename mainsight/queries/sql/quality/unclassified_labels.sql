-- The header labels of unrecognised readings.
SELECT coalesce(header_label, '') AS header_label, count(*) AS row_count, count(DISTINCT file_name) AS file_count,
    list_sort(list(DISTINCT file_name))[:3] AS sample_files, arg_min(unit, reading_id) AS unit,
    min(value) AS min_value, avg(value) AS mean_value, max(value) AS max_value
FROM (SELECT *, CASE WHEN NOT isnan(raw_value) THEN raw_value END AS value FROM sensor_readings WHERE kind = 'AUTRE')
GROUP BY 1
