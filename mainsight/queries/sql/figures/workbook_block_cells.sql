-- One row per label and month column of the two blocks of each indicator sheet.
-- Uses: read_cells, folded_aliases
WITH cells AS (SELECT * FROM read_cells WHERE feed = 'kpi'),
files AS (
    SELECT file_name, first(code ORDER BY length(spelling) DESC, code) AS province_code
    FROM (SELECT DISTINCT file_name FROM cells)
    JOIN folded_aliases ON contains(strip_accents(lower(regexp_replace(file_name, '[\s\pZ]+', ' ', 'g'))), spelling)
    WHERE list_name = 'province' GROUP BY 1
), months AS (
    SELECT file_name, sheet_name, row_no AS header_row, col_no,
        CASE WHEN cell_type = 'date' THEN month
             WHEN text SIMILAR TO '[A-Za-z]{3}[-_ ]\d\d' THEN try_strptime(text[:3] || '20' || text[5:], '%b%Y')::DATE
        END AS period_month
    FROM cells WHERE row_no IN (0, 23) AND col_no > 0 AND period_month IS NOT NULL
), labels AS (
    SELECT file_name, sheet_name, row_no, text AS item_label, CASE WHEN row_no < 23 THEN 0 ELSE 23 END AS header_row
    FROM cells WHERE col_no = 0 AND text <> '' AND row_no BETWEEN 1 AND 34 AND row_no <> 23
)
SELECT file_name, sheet_name, row_no, col_no, province_code,
    CASE header_row WHEN 0 THEN 'indicateurs' ELSE 'reclamations' END AS data_type, item_label, period_month, cell_text
FROM labels
JOIN files USING (file_name)
JOIN months USING (file_name, sheet_name, header_row)
LEFT JOIN cells USING (file_name, sheet_name, row_no, col_no)
