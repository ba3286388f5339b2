-- The header line of each logger file that has one.
-- Uses: logger_texts, logger_file_lines
SELECT file_path, is_counter, channel_no, line_no AS header_no, line AS header
FROM logger_file_lines JOIN logger_texts USING (file_path)
WHERE CASE WHEN is_counter THEN line ILIKE '%date%' AND contains(line, chr(9))
           ELSE line ILIKE '%time%' AND contains(line, ',') AND NOT contains(line, 'Site Name') END
QUALIFY row_number() OVER (PARTITION BY file_path ORDER BY line_no) = 1
