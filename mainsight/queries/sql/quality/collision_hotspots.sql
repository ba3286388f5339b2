-- The collisions of each logger point.
-- Uses: reading_collisions
SELECT point_code, count(*) AS collisions, count(*) FILTER (raw_values[1] < raw_values[-1]) AS disagreements,
    sum(copies - 1)::BIGINT AS surplus_rows, max(file_count) AS most_files
FROM reading_collisions
GROUP BY 1
