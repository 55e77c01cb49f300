SELECT a.ticket_id,
       CAST(row_number() OVER (PARTITION BY a.ticket_id ORDER BY a.created_at, a.id) AS INTEGER) AS position,
       a.id, a.file_name, a.mime_type, a.size_bytes, a.user_id, u.full_name AS user_name,
       u.email AS user_email, a.created_at
FROM attachments a LEFT JOIN users u ON u.id = a.user_id
WHERE a.ticket_id IN (SELECT id FROM tickets)
