-- The rejected rows per feed and reason.
-- Uses: reading_rejects, efficiency_history_rows, supply_matrix_rows, workbook_cell_checks, billing_values
WITH rejects (feed, reject_reason, file_name) AS (
    SELECT 'readings', reject_reason, file_name FROM reading_rejects
    UNION ALL SELECT 'history', reject_reason, file_name FROM efficiency_history_rows
    UNION ALL SELECT 'supply', reject_reason, file_name FROM supply_matrix_rows
    UNION ALL SELECT 'kpi', outcome, file_name FROM workbook_cell_checks WHERE outcome NOT IN ('valide', 'vide')
    UNION ALL
    SELECT 'billing',
        CASE WHEN contract_no IS NULL THEN 'police_manquante' WHEN end_date IS NULL THEN 'mois_invalide'
             WHEN NOT EXISTS (SELECT 1 FROM service_units WHERE unit_type = 'area' AND unit_code = area_code)
             THEN 'loc_sec_inconnu' END,
        file_name
    FROM billing_values
)
SELECT feed, reject_reason, count(*) AS row_count, count(DISTINCT file_name) AS file_count
FROM rejects
WHERE reject_reason IS NOT NULL
GROUP BY 1, 2
