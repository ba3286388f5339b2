-- Every extracted reading with its reject reason, if any, and its quality.
SELECT r.*,
    CASE WHEN raw_value IS NULL OR isnan(raw_value) THEN 'valeur_null'
         WHEN read_at IS NULL AND source_code = 'PCWIN' THEN 'datehe_invalide'
         WHEN read_at IS NULL THEN 'date_heure_invalide'
         WHEN coalesce(source_code, '') NOT IN ('PMAC_LIVE', 'PMAC_ARCHIVE', 'PCWIN') THEN 'source_mesure_introuvable'
         WHEN point_code NOT IN (SELECT point_code FROM measure_points) THEN 'point_mesure_introuvable'
         WHEN abs(raw_value) > most THEN 'valeur_BAD_seuil_absolu' END AS reject_reason,
    CASE WHEN raw_value NOT BETWEEN 0 AND normal AND normal IS NOT NULL THEN 'SUSPECT' ELSE 'GOOD' END AS quality
FROM sensor_readings r
LEFT JOIN (VALUES
    (false, 'DEBIT', 5000, 50000), (false, 'INDEX', 999999999999, 999999999999), (false, 'PRESSION', 200, 500),
    (true, 'DEBIT', 5000, 50000), (true, 'INDEX', 999999999999, 999999999999), (true, 'PRESSION', 20, 100),
    (true, 'VOLUME', 100000, 1000000)
) AS l (is_scada, kind, normal, most) ON l.kind = r.kind AND l.is_scada = (r.source_code = 'PCWIN')
