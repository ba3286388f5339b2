-- The readable lines after each logger file's header.
-- Uses: logger_file_lines, logger_headers
WITH sites AS (
    SELECT file_path, string_split(arg_min(line, line_no), ',')[2] AS site
    FROM logger_file_lines WHERE contains(line, 'Site Name') GROUP BY file_path
), split AS (
    SELECT file_path, line_no, is_counter,
        regexp_replace(line, '^[\s\pZ]+|[\s\pZ]+$', '', 'g') AS text,
        CASE WHEN is_counter THEN [string_split(text, chr(9))[1], string_split(text, chr(9))[2], NULL]
             ELSE [split_part(text, ',', 1), regexp_extract(text, ',(.*)', 1), site] END AS written
    FROM logger_file_lines JOIN logger_headers USING (file_path) LEFT JOIN sites USING (file_path)
    WHERE line_no > header_no
), parsed AS (
    SELECT file_path, line_no,
        list_transform(written, lambda field:
            trim(regexp_replace(field, '^[\s\pZ]+|[\s\pZ]+$', '', 'g'), '"')) AS fields,
        CASE WHEN regexp_full_match(fields[1], '\d\d/\d\d/\d{4}([\s\pZ]+([01]\d|2[0-3]):[0-5]\d(:[0-5]\d)?)?')
             THEN try_strptime(regexp_replace(fields[1], '[\s\pZ]+', ' '),
                               ['%d/%m/%Y', '%d/%m/%Y %H:%M', '%d/%m/%Y %H:%M:%S']) END AS read_at,
        replace(regexp_replace(fields[2], '[ \xA0\x{202F}]', '', 'g'), ',', '.') AS digits,
        CASE WHEN regexp_full_match(digits, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
             THEN digits::DOUBLE END AS raw_value
    FROM split
)
SELECT file_path, line_no, read_at, raw_value, fields[3] AS site_name
FROM parsed
WHERE read_at IS NOT NULL AND (raw_value IS NOT NULL OR lower(fields[2]) = 'nan')
