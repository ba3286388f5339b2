-- The lowest flow of each channel and day.
-- Uses: point_readings
SELECT point_code, source_code, channel, reading_day, count(*) AS readings,
    min(flow) AS min_flow, avg(flow) AS mean_flow, max(flow) AS max_flow,
    CASE WHEN avg(flow) > 0 THEN 100 * min(flow) / avg(flow) END AS min_pct,
    first(read_at ORDER BY flow, read_at) AS min_at
FROM point_readings
WHERE is_active AND flow >= 0
GROUP BY ALL
HAVING count(*) >= 10
