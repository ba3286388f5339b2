-- The centre, indicator and complaint lists.
-- Uses: published_types
SELECT 'centre' AS dimension, unit_code AS code, unit_name AS title, category, province_code, false AS is_custom
FROM service_units
WHERE unit_type = 'centre' AND province_code IN (SELECT code FROM code_lists WHERE list_name = 'province')
UNION ALL
SELECT 'centre', 'AGREG_DP', NULL, NULL, 'ALL', false
UNION ALL
SELECT list_name, code, title, category, NULL, false FROM published_types
UNION ALL
SELECT 'complaint', published_code, regexp_replace(title, '^[\s\pZ]+|[\s\pZ]+$', '', 'g'),
    coalesce(category, 'Reclamation_Divers'), NULL, true
FROM published_types JOIN entry_lines ON type_code = code
WHERE is_freely_typed AND published_code IS NOT NULL AND line_state = 'valide_regional'
QUALIFY line_id = min(line_id) OVER (PARTITION BY published_code)
