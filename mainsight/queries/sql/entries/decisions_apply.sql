-- The lines after replaying the queued decisions one by one.
-- Uses: pending_commands
WITH RECURSIVE commands AS (
    SELECT line_id, acted_at, given ->> 'stage' AS stage, given ->> 'verdict' AS verdict, given ->> 'reason' AS reason,
        row_number() OVER (PARTITION BY line_id ORDER BY action_id) AS step
    FROM pending_commands WHERE action_code = 'DECISION'
), replay AS (
    SELECT line_id, line_state, modified_at, 0::BIGINT AS accepted, 0::BIGINT AS step FROM entry_lines
    UNION ALL
    SELECT line_id, CASE WHEN is_allowed THEN verdict || '_' || stage ELSE line_state END,
        CASE WHEN is_allowed THEN acted_at ELSE modified_at END, accepted + (is_allowed IS TRUE)::BIGINT, step
    FROM (
        SELECT r.* EXCLUDE (step), c.* EXCLUDE (line_id),
            (verdict = 'valide' OR (verdict = 'rejete' AND regexp_matches(reason, '[^\s\pZ]')))
            AND CASE stage WHEN 'dp' THEN NOT regexp_matches(coalesce(line_state, ''), '^(valide|rejete)_')
                           WHEN 'regional' THEN coalesce(line_state, '') NOT SIMILAR TO '(valide|rejete)_regional'
                END AS is_allowed
        FROM replay r JOIN commands c ON c.line_id = r.line_id AND c.step = r.step + 1
    )
)
SELECT line_id, line_state, modified_at, accepted, step - accepted AS refused
FROM replay
QUALIFY step = max(step) OVER (PARTITION BY line_id)
