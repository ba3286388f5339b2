-- Every unmatched name against every spelling of its list.
-- Uses: sheet_records, read_cells, zone_spellings, sector_spellings, folded_aliases, workbook_cell_checks
WITH labels AS (
    SELECT sheet_name, item_label, c.data_type, centre_code, type_code
    FROM workbook_cell_checks c JOIN workbook_block_cells USING (file_name, sheet_name, row_no, col_no)
), written (list_name, name) AS (
    SELECT 'zone', spelling FROM (
        SELECT cells['NOM_ETAGE'].squeezed AS spelling FROM sheet_records
        WHERE feed IN ('history', 'allocation', 'zone_lengths')
        UNION SELECT squeezed FROM read_cells WHERE feed = 'supply' AND col_no = 0 AND row_no > 1
    ) ANTI JOIN zone_spellings USING (spelling)
    UNION SELECT 'sector', cells['NOM_SEC_HY'].folded FROM sheet_records
        WHERE feed = 'sector_lengths' AND cells['NOM_SEC_HY'].folded NOT IN (SELECT spelling FROM sector_spellings)
    UNION SELECT 'centre', sheet_name FROM labels WHERE centre_code IS NULL
    UNION SELECT if(data_type = 'indicateurs', 'indicator', 'complaint'), item_label FROM labels WHERE type_code IS NULL
), names AS (
    SELECT DISTINCT list_name, strip_accents(lower(trim(regexp_replace(name, '[\s\pZ]+', ' ', 'g')))) AS unmatched_name
    FROM written WHERE unmatched_name <> ''
), known AS (
    FROM folded_aliases
    UNION SELECT 'sector', sector_code, spelling FROM sector_spellings
    UNION SELECT 'zone', unit_code, strip_accents(lower(trim(regexp_replace(unnest(aliases), '[\s\pZ]+', ' ', 'g'))))
        FROM service_units WHERE unit_type = 'zone'
), pairs AS (
    -- This `levenshtein` counts bytes, so each letter first becomes the place at which the name has it.
    SELECT list_name, unmatched_name, code, min(levenshtein(
        array_to_string([chr(strpos(unmatched_name, c)::INTEGER + 1) FOR c IN string_split(unmatched_name, '')], ''),
        array_to_string([chr(strpos(unmatched_name, c)::INTEGER + 1) FOR c IN string_split(spelling, '')], '')
    ))::INTEGER AS distance
    FROM names JOIN known USING (list_name)
    GROUP BY ALL
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY list_name, unmatched_name ORDER BY distance, code) AS place
    FROM pairs WHERE distance <= 5 AND 3 * distance <= length(unmatched_name) QUALIFY place <= 3
)
SELECT list_name, unmatched_name, coalesce(place, 0)::INTEGER AS suggestion_no, code AS suggested_code, distance
FROM names LEFT JOIN ranked USING (list_name, unmatched_name)
