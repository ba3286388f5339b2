-- The choices of the dashboard filters.
WITH years (list_name, year) AS (
    SELECT 'entry_year', year(period_month) FROM entry_batches
    UNION
    SELECT 'audit_year', year(acted_at) FROM app_actions WHERE NOT is_pending AND acted_at IS NOT NULL
)
SELECT list_name, year::VARCHAR AS choice,
    row_number() OVER (PARTITION BY list_name ORDER BY year DESC) AS list_position
FROM years
UNION ALL
SELECT list_name, code, row_number() OVER (PARTITION BY list_name ORDER BY display_order NULLS FIRST, code)
FROM code_lists WHERE list_name = 'province' OR (list_name IN ('indicator', 'complaint') AND is_active)
UNION ALL
SELECT 'centre', unit_code, row_number() OVER (ORDER BY unit_name, unit_code)
FROM service_units WHERE unit_type = 'centre'
UNION ALL
SELECT 'user', code, row_number() OVER (ORDER BY category NULLS FIRST, province_code NULLS FIRST, title, code)
FROM code_lists WHERE list_name = 'user'
