-- The queued commands with their details as JSON and their user's role.
-- Uses: known_users
SELECT a.*, try_cast(details AS JSON) AS given, user_name, role,
    coalesce(role IN ('admin_dp', 'super_admin'), false) AS by_administrator
FROM app_actions a LEFT JOIN known_users USING (user_code)
WHERE is_pending
