-- The 500 newest audit events of 2025.
-- Uses: known_users
SELECT action_id, (row_number() OVER (ORDER BY acted_at DESC, action_id DESC))::INTEGER AS list_position, acted_at,
    action_code, batch_id, details, user_code, user_name, role AS user_role, province_code
FROM app_actions JOIN known_users USING (user_code)
WHERE NOT is_pending AND year(acted_at) = 2025
QUALIFY list_position <= 500
