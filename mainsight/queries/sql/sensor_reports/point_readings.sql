-- The stored readings with their day and what is known of their point.
-- Uses: readings_load
SELECT r.*, read_at::DATE AS reading_day, p.* EXCLUDE (point_code, source_code, memberships, channel_labels)
FROM readings_load r JOIN measure_points p USING (point_code)
