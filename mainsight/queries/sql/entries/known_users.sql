-- The users of the entry application.
SELECT code AS user_code, title AS user_name, category AS role, province_code, is_active
FROM code_lists
WHERE list_name = 'user'
