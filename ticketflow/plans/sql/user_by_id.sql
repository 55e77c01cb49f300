SELECT id, email, full_name, role, active
FROM users WHERE id IN (SELECT reporter_id FROM tickets)
