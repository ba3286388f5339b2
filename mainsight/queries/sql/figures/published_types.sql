-- The active indicator and complaint types, with the code under which their figures are stored.
SELECT *,
    list_name = 'complaint' AND starts_with(code, 'DIVERS_CUSTOM_') AS is_freely_typed,
    nullif(trim(regexp_replace(strip_accents(lower(title)), '[^a-z0-9]+', ' ', 'g')), '') AS words,
    CASE WHEN is_freely_typed THEN 'CUSTOM_' || upper(md5(words)[:8]) ELSE code END AS published_code
FROM code_lists
WHERE is_active AND list_name IN ('indicator', 'complaint')
