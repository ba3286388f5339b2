-- The figures of the supply matrices.
-- Uses: read_cells, zone_spellings
SELECT c.file_name, c.sheet_name, c.row_no, c.col_no, zone_code, h.month AS period_month, c.number AS supplied,
    CASE WHEN h.month IS NULL THEN 'mois_invalide' WHEN zone_code IS NULL THEN 'etage_inconnu' END AS reject_reason
FROM read_cells c
JOIN read_cells h ON h.file_name = c.file_name AND h.sheet_name = c.sheet_name AND h.col_no = c.col_no AND h.row_no = 0
JOIN read_cells z ON z.file_name = c.file_name AND z.sheet_name = c.sheet_name AND z.row_no = c.row_no AND z.col_no = 0
LEFT JOIN zone_spellings ON spelling = z.squeezed
WHERE c.feed = 'supply' AND c.row_no >= 2 AND c.col_no >= 1 AND h.text <> '' AND z.text <> ''
