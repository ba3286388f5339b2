-- The comments on batches in the audit log.
-- Uses: known_users
SELECT action_id, batch_id, coalesce(try_cast(details AS JSON) ->> 'niveau', '') AS stage,
    coalesce(try_cast(details AS JSON) ->> 'commentaire', '') AS comment_text, user_name AS author_name, acted_at,
    row_number() OVER (PARTITION BY batch_id ORDER BY acted_at DESC NULLS LAST, action_id DESC) = 1 AS is_latest
FROM app_actions JOIN known_users USING (user_code)
WHERE NOT is_pending AND starts_with(action_code, 'COMMENTAIRE_LOT_') AND batch_id IS NOT NULL
