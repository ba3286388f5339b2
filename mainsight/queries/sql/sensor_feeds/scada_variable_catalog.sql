-- The classes of every SCADA variable.
WITH tested AS (
    SELECT variable_id,
        lower(coalesce(variable_label, '')) AS label,
        lower(regexp_replace(coalesce(unit, ''), '^[\s\pZ]+|[\s\pZ]+$', '', 'g')) AS plain_unit,
        contains(label, 'pression') OR plain_unit = 'bar' AS is_pressure,
        contains(label, 'volume') AND contains(label, 'journalier') AS is_volume,
        contains(label, 'min') AND regexp_matches(label, 'd[eé]bit') AS is_minimum,
        regexp_matches(label, 'd[eé]bit') OR plain_unit = 'm3/h' AS is_flow,
        regexp_matches(label, 'comptage|index') AS is_counter
    FROM scada_variables
)
SELECT variable_id,
    CASE WHEN contains(label, 'vol') AND contains(label, 'journ') THEN 'VOLUME'
         WHEN contains(label, 'press') OR plain_unit IN ('m', 'bar', 'mbar') THEN 'PRESSION'
         WHEN regexp_matches(label, 'd[eé]bit|flow') OR plain_unit IN ('m3/h', 'm3/hr', 'l/s', 'cum/hr') THEN 'DEBIT'
         WHEN regexp_matches(label, 'comptage|index|cumul') THEN 'INDEX'
         ELSE 'AUTRE' END AS kind,
    printf('%s_%02d', kind, (variable_id % 100 + 100) % 100) AS channel,
    CASE WHEN is_pressure THEN 'PRESSION' WHEN is_volume THEN 'VOLUME_JOURNALIER'
         WHEN is_minimum THEN 'DEBIT_MIN_JOURNALIER' WHEN is_flow THEN 'DEBIT'
         WHEN is_counter THEN 'INDEX' ELSE 'AUTRE' END AS display_class,
    CASE WHEN is_volume THEN 'VOLUME_JOURNALIER_CALCULE' WHEN is_minimum THEN 'DEBIT_MIN_JOURNALIER_CALCULE'
         WHEN is_counter THEN 'INDEX_CUMULATIF' WHEN is_flow THEN 'DEBIT_INSTANTANE'
         WHEN is_pressure THEN 'PRESSION_INSTANTANEE' ELSE 'AUTRE' END AS nature,
    CASE WHEN contains(label, 'jour') THEN 'JOURNALIER' ELSE 'INSTANTANE' END AS granularity,
    regexp_matches(label, 'amont|inlet|entree|entrée') AS is_upstream,
    regexp_matches(label, 'aval|outlet|sortie') AS is_downstream
FROM tested
