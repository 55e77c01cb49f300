SELECT h.ticket_id,
       CAST(row_number() OVER (PARTITION BY h.ticket_id ORDER BY h.changed_at DESC, h.id DESC) AS INTEGER) AS position,
       h.id, h.action, h.description, h.user_id, u.full_name AS user_name, u.email AS user_email,
       h.old_value, h.new_value, h.changed_at
FROM history h LEFT JOIN users u ON u.id = h.user_id
WHERE h.ticket_id IN (SELECT id FROM tickets)
