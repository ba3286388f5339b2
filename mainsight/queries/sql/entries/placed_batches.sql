-- The batches of known centres with their state and author.
-- Uses: batch_status, known_users
SELECT b.*, c.province_code, unit_name AS centre_name, batch_state, line_count, user_name AS author_name,
    role AS author_role
FROM entry_batches b
JOIN batch_status USING (batch_id)
JOIN service_units c ON unit_id = centre_id AND unit_type = 'centre'
LEFT JOIN known_users ON user_code = created_by
