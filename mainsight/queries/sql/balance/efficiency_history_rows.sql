-- The rows of the efficiency history.
-- Uses: sheet_records, zone_spellings
SELECT file_name, sheet_name, row_no, zone_code, cells['Mois_année'].month AS period_month,
    try_cast(trunc(cells['Nombre de clients'].number) AS BIGINT) AS customers, cells['Vol amené'].number AS supplied,
    cells['Vol Facturé'].number AS billed, cells['Rendement'].number AS efficiency,
    CASE WHEN efficiency > 2 THEN 'rendement_aberrant_gt_2.0' WHEN period_month IS NULL THEN 'mois_invalide'
         WHEN zone_code IS NULL THEN 'etage_inconnu' END AS reject_reason
FROM sheet_records LEFT JOIN zone_spellings ON spelling = cells['NOM_ETAGE'].squeezed
WHERE feed = 'history'
