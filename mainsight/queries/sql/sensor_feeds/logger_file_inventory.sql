-- The logger files worth loading.
-- Uses: logger_texts, logger_file_lines
SELECT file_path, source_code, point_code, channel_no, is_counter, encoding,
    (SELECT count(*) FROM logger_file_lines l WHERE l.file_path = f.file_path) AS line_count
FROM logger_texts f
