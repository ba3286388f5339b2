-- The valid readings per source and number of days between reading and extraction, reset clocks apart.
-- Uses: checked_readings
SELECT source_code, CASE WHEN year(read_at) >= 2010 THEN (extracted_at::DATE - read_at::DATE)::INTEGER END AS days_late,
    year(read_at) < 2010 AS is_clock_fault, count(*) AS readings, count(DISTINCT point_code) AS points
FROM checked_readings
WHERE reject_reason IS NULL
GROUP BY 1, 2, 3
