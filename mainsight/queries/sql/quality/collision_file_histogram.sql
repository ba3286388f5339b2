-- The collisions by number of files.
-- Uses: reading_collisions
SELECT file_count, count(*) AS collisions, sum(copies)::BIGINT AS row_count FROM reading_collisions GROUP BY 1
