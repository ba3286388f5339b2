-- The logger readings that share a point, kind and time.
SELECT point_code, kind, read_at, count(*) AS copies, count(DISTINCT file_name) AS file_count,
    list_sort(list(DISTINCT file_name)) AS file_names, list_sort(list(DISTINCT channel)) AS channels,
    coalesce(list_sort(list(raw_value) FILTER (NOT isnan(raw_value))), []) AS raw_values
FROM sensor_readings
WHERE read_at IS NOT NULL AND source_code IS DISTINCT FROM 'PCWIN'
GROUP BY 1, 2, 3
HAVING count(*) > 1
