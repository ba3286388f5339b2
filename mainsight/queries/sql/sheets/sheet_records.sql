-- Each sheet row after the first, with its cells by header and its place in sheet order.
-- Uses: read_cells
WITH headers AS (
    SELECT file_name, sheet_name, replace(replace(text, 'Mois _', 'Mois_'), 'Vol Amené', 'Vol amené') AS header,
        min(col_no) AS col_no
    FROM read_cells WHERE row_no = 0 GROUP BY ALL
)
SELECT feed, file_name, sheet_name, row_no, row_number() OVER (ORDER BY file_name, sheet_name, row_no) AS sheet_order,
    map_from_entries(list((header, struct_pack(
        text := nullif(text, ''), squeezed, folded, digits, number, month,
        is_ticked := (cell_type = 'boolean' AND text = 'true') OR squeezed = 'oui'
    ))) FILTER (header IS NOT NULL)) AS cells
FROM read_cells LEFT JOIN headers USING (file_name, sheet_name, col_no)
WHERE row_no > 0 AND feed NOT IN ('kpi', 'supply')
GROUP BY 1, 2, 3, 4
