-- The logger files worth loading, decoded and cut into lines.
WITH wanted AS (
    SELECT *, regexp_extract(file_path, '[^/]*$') AS name, regexp_replace(hex(content), '^EFBBBF', '') AS digits
    FROM landing_files
    WHERE regexp_matches(file_path, '^(live|archive)/.*\.csv$')
      AND NOT regexp_matches(file_path, '(?i)(_ALM|_LOG|~\$)[^/]*$|/(BACKUP|LOG)/')
), coded AS (
    SELECT *,
        string_split(regexp_replace(name, '(?i:_INX)?\.csv$', ''), '_') AS pieces,
        list_transform(regexp_extract_all(digits, '..'), lambda pair: ('0x' || pair)::INTEGER) AS bytes,
        CASE WHEN try(decode(content)) IS NOT NULL THEN 'utf-8'
             WHEN list_has_any(bytes, [129, 141, 143, 144, 157]) THEN 'latin-1'
             ELSE 'cp1252' END AS encoding
    FROM wanted
)
SELECT file_path, modified_at, encoding,
    CASE WHEN file_path LIKE 'live/%' THEN 'PMAC_LIVE' ELSE 'PMAC_ARCHIVE' END AS source_code,
    CASE WHEN pieces[1] SIMILAR TO '[0-9]{1,3}' THEN lpad(pieces[1], 4, '0') ELSE pieces[1] END AS point_code,
    CASE WHEN pieces[2] SIMILAR TO '[0-9]' THEN '0' || pieces[2] ELSE coalesce(pieces[2], '01') END AS channel_no,
    contains(upper(name), '_INX') AS is_counter,
    regexp_split_to_array(
        coalesce(
            try(decode(unhex(digits))),
            array_to_string(list_transform(bytes, lambda byte:
                -- What cp1252 has at the bytes 128 to 159.
                CASE WHEN encoding = 'cp1252' AND byte BETWEEN 128 AND 159
                     THEN substr('€?‚ƒ„…†‡ˆ‰Š‹Œ?Ž??‘’“”•–—˜™š›œ?žŸ', byte - 127, 1) ELSE chr(byte) END), '')),
        '\r\n|\r|\n') AS lines
FROM coded
