-- The queued corrections that are applied.
-- Uses: pending_commands, line_decisions
WITH applied AS (
    SELECT action_id, line_id, try_cast(given ->> 'value' AS DOUBLE) AS new_value, role, line_state, type_code,
        coalesce(lag(new_value) OVER (PARTITION BY line_id ORDER BY action_id), raw_value) AS old_value,
        (SELECT decision_position FROM line_decisions d WHERE d.line_id = l.line_id
         ORDER BY verdict IS DISTINCT FROM 'rejete', decided_at DESC NULLS LAST, decision_position DESC
         LIMIT 1) AS anchor_position
    FROM pending_commands JOIN entry_lines l USING (line_id)
    WHERE action_code = 'CORRECTION' AND new_value IS NOT NULL
)
SELECT action_id, line_id, old_value, new_value,
    CASE WHEN unit = 'count' THEN trunc(new_value)::BIGINT WHEN code IS NOT NULL THEN 0 END AS complaint_count,
    CASE WHEN unit = 'hours' THEN new_value WHEN code IS NOT NULL THEN 0 END AS outage_hours,
    CASE WHEN unit = 'days' THEN new_value WHEN code IS NOT NULL THEN 0 END AS handling_days,
    anchor_position, anchor_position IS NOT NULL AND coalesce(abs(new_value - old_value) >= 0.001, true) AS is_logged,
    (role = 'admin_regional' AND line_state = 'valide_regional') IS TRUE AS is_reapproved
FROM applied LEFT JOIN code_lists ON code = type_code AND list_name = 'complaint'
