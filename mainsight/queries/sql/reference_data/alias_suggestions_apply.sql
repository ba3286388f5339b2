-- Each name's nearest member, accepted if it is at most one edit away, has no rival and bears the same numbers.
-- Uses: name_suggestions
WITH spellings (list_name, code, alias) AS (
    SELECT unit_type, unit_code, unnest(aliases) FROM service_units WHERE unit_type <> 'sector'
    UNION SELECT list_name, code, unnest(aliases) FROM code_lists
)
SELECT list_name, unmatched_name, suggested_code, distance, CASE WHEN distance <= 1 AND NOT EXISTS (
    FROM name_suggestions rival
    WHERE rival.list_name = s.list_name AND rival.unmatched_name = s.unmatched_name
      AND rival.suggestion_no > 1 AND rival.distance = s.distance
) AND EXISTS (
    FROM spellings k
    WHERE k.list_name = s.list_name AND k.code = s.suggested_code
      AND regexp_extract_all(k.alias, '[0-9]+') = regexp_extract_all(s.unmatched_name, '[0-9]+')
) THEN suggested_code END AS accepted_code
FROM name_suggestions s WHERE suggestion_no <= 1
