-- The non-blank lines of the logger files.
-- Uses: logger_texts
SELECT * FROM (
    SELECT file_path, generate_subscripts(lines, 1)::INTEGER AS line_no, encoding, unnest(lines) AS line
    FROM logger_texts
)
WHERE regexp_matches(line, '[^\s\pZ\x85]')
