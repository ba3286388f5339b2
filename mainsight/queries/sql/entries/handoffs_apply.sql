-- The transfers and change requests after the queued commands.
-- Uses: pending_commands
WITH entries AS (
    SELECT batch_id, 'transfer' AS handoff_type, NULL::BIGINT AS action_id, position, t.sent_by AS opened_by,
        NULL AS recipient, t.note AS note, t.sent_at AS opened_at, t.is_done IS FALSE AS was_open
    FROM (SELECT batch_id, unnest(transfers) AS t, generate_subscripts(transfers, 1) AS position FROM entry_batches)
    UNION ALL
    SELECT batch_id, 'request', NULL, position, r.requested_by, r.recipient, r.note, r.requested_at,
        r.request_state IS NOT DISTINCT FROM 'en_attente'
    FROM (SELECT batch_id, unnest(change_requests) AS r, generate_subscripts(change_requests, 1) AS position
          FROM entry_batches)
    UNION ALL
    SELECT batch_id, CASE action_code WHEN 'TRANSFERT' THEN 'transfer' ELSE 'request' END, action_id, NULL, user_code,
        CASE action_code WHEN 'DEMANDE_MODIF' THEN given ->> 'recipient' END, given ->> 'note', acted_at, true
    FROM pending_commands SEMI JOIN entry_batches USING (batch_id)
    WHERE action_code IN ('TRANSFERT', 'DEMANDE_MODIF')
), closed AS (
    SELECT *,
        (row_number() OVER (PARTITION BY batch_id, handoff_type ORDER BY action_id NULLS FIRST, position))::INTEGER
            AS list_position,
        (SELECT min(c.action_id) FROM pending_commands c
         WHERE was_open AND c.batch_id = e.batch_id AND (e.action_id IS NULL OR c.action_id > e.action_id)
           AND CASE handoff_type WHEN 'transfer' THEN action_code = 'FIN_TRANSFERT'
               ELSE action_code = 'FIN_MODIF' AND user_code = recipient END) AS closed_by
    FROM entries e
)
SELECT e.batch_id, handoff_type, list_position, opened_by, recipient, note, opened_at,
    was_open AND closed_by IS NULL AS is_open, c.acted_at AS closed_at,
    is_open AND row_number() OVER (
        PARTITION BY e.batch_id, handoff_type, is_open ORDER BY opened_at DESC NULLS LAST, list_position DESC
    ) = 1 AS is_current
FROM closed e LEFT JOIN pending_commands c ON c.action_id = closed_by
