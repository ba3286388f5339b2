-- The lines that have corrections.
WITH gathered AS (SELECT *, flatten([d.corrections FOR d IN decisions]) AS changes FROM entry_lines)
SELECT line_id, batch_id, type_code, line_state, raw_value, len(changes) AS corrections,
    list_max([c.corrected_at FOR c IN changes]) AS corrected_at
FROM gathered
WHERE len(changes) > 0
