-- Every spreadsheet cell with its text trimmed, squeezed and folded, and read as a number and as a month.
WITH texts AS (
    SELECT *,
        regexp_replace(cell_text, '^[\s\pZ]+|[\s\pZ]+$', '', 'g') AS text,
        lower(regexp_replace(text, '[\s\pZ]+', ' ', 'g')) AS squeezed,
        regexp_extract(replace(lower(text), '.', ''), '^(\pL+)[- ]+(\d{4}|\d\d)$', ['name', 'year']) AS named
    FROM workbook_cells
), month_names AS (
    SELECT month_no, unnest(string_split(spellings, ' ')) AS name
    FROM (VALUES (1, 'jan janv'), (2, 'feb févr fév fev'), (3, 'mar mars'), (4, 'apr avr avril'), (5, 'may mai'),
                 (6, 'jun juin'), (7, 'jul juil'), (8, 'aug août aou'), (9, 'sep sept'), (10, 'oct'), (11, 'nov'),
                 (12, 'dec déc')) AS months (month_no, spellings)
)
SELECT texts.* EXCLUDE (named), strip_accents(squeezed) AS folded,
    nullif(regexp_extract(replace(regexp_replace(text, '[ \xA0\x{202F}]', '', 'g'), ',', '.'),
                          '^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$'), '') AS digits,
    digits::DOUBLE AS number,
    try_cast(CASE WHEN regexp_matches(text, '^\d{4}-\d\d-\d\d') THEN text[:7]
                  WHEN lower(text) SIMILAR TO 'mois \d\d/\d{4}' THEN text[9:] || '-' || text[6:7]
                  ELSE right('20' || named.year, 4) || '-' || month_no END || '-01' AS DATE) AS month
FROM texts LEFT JOIN month_names ON month_names.name = named.name
