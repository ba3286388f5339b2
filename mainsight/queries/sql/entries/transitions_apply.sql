-- The lines after replaying the queued batch commands one by one.
-- Uses: pending_commands
WITH RECURSIVE commands AS (
    SELECT batch_id, action_code, acted_at, by_administrator, recipient.role AS recipient_role,
        row_number() OVER (PARTITION BY batch_id ORDER BY action_id) AS step
    FROM pending_commands LEFT JOIN known_users recipient ON recipient.user_code = (given ->> 'recipient')
    WHERE action_code IN ('SOUMISSION', 'RESOUMISSION', 'DEMANDE_MODIF', 'FIN_MODIF')
), replay AS (
    SELECT line_id, batch_id, line_state, 0::BIGINT AS changes, 0::BIGINT AS auto_approvals, modified_at,
        0::BIGINT AS step
    FROM entry_lines
    UNION ALL
    SELECT line_id, batch_id, coalesce(new_state, line_state), changes + (new_state IS NOT NULL)::BIGINT,
        auto_approvals + (new_state IS NOT DISTINCT FROM 'valide_dp')::BIGINT,
        CASE WHEN new_state IS NULL THEN modified_at ELSE acted_at END, step + 1
    FROM (
        SELECT r.*, acted_at,
            CASE WHEN action_code = 'RESOUMISSION' AND by_administrator
                      AND line_state IN ('brouillon', 'rejete_dp', 'rejete_regional', 'soumis') THEN 'valide_dp'
                 WHEN action_code LIKE '%SOUMISSION'
                      AND line_state IN ('brouillon', 'rejete_dp', 'rejete_regional') THEN 'soumis'
                 WHEN action_code = 'DEMANDE_MODIF' AND line_state = 'valide_regional'
                      THEN CASE recipient_role WHEN 'admin_dp' THEN 'modif_admin_dp' ELSE 'modif_agent_dp' END
                 WHEN action_code = 'FIN_MODIF' AND by_administrator AND line_state = 'modif_admin_dp' THEN 'valide_dp'
                 WHEN action_code = 'FIN_MODIF' AND NOT by_administrator AND line_state = 'modif_agent_dp' THEN 'soumis'
            END AS new_state
        FROM replay r JOIN commands c ON c.batch_id = r.batch_id AND c.step = r.step + 1
    )
)
SELECT line_id, line_state, changes, auto_approvals, modified_at
FROM replay
QUALIFY step = max(step) OVER (PARTITION BY line_id)
