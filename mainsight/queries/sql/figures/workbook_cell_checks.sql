-- Whether each workbook figure can load.
-- Uses: workbook_block_cells
WITH known AS (SELECT list_name, spelling, min(code) AS code FROM folded_aliases GROUP BY ALL),
matched AS (
    SELECT b.*, number, t.code AS type_code, CASE sheet_name WHEN 'Recap DP' THEN 'AGREG_DP'
        ELSE c.code END AS centre_code,
        rtrim(data_type, 's') AS singular
    FROM workbook_block_cells b
    LEFT JOIN read_cells USING (file_name, sheet_name, row_no, col_no)
    LEFT JOIN known c ON c.list_name = 'centre'
        AND c.spelling = strip_accents(lower(trim(regexp_replace(sheet_name, '[\s\pZ]+', ' ', 'g'))))
    LEFT JOIN known t ON t.list_name = CASE data_type WHEN 'indicateurs' THEN 'indicator' ELSE 'complaint' END
        AND t.spelling = strip_accents(lower(regexp_replace(item_label, '[\s\pZ]+', ' ', 'g')))
)
SELECT file_name, sheet_name, row_no, col_no, province_code, data_type, period_month, centre_code, type_code,
    number AS raw_value,
    CASE WHEN centre_code IS NULL THEN 'centre_non_reconnu'
         WHEN type_code IS NULL THEN 'libelle_' || singular || '_inconnu'
         WHEN number IS NULL THEN 'vide'
         WHEN type_code NOT IN (SELECT code FROM code_lists WHERE is_active)
             THEN 'id_type_' || singular || '_introuvable'
         ELSE 'valide' END AS outcome
FROM matched
