-- The busiest existing ticket (most history rows, smallest id on ties), read by its reporter.
WITH ex AS (SELECT DISTINCT id, reporter_id FROM tickets),
top AS (SELECT h.ticket_id FROM history h JOIN ex ON ex.id = h.ticket_id
        GROUP BY 1 ORDER BY count(*) DESC, h.ticket_id LIMIT 1)
SELECT 'ok' AS outcome,
       CAST(row_number() OVER (ORDER BY h.changed_at DESC, h.id DESC) AS INTEGER) AS position,
       h.id, h.action, h.description, h.user_id, u.full_name AS user_name, u.email AS user_email,
       h.old_value, h.new_value, h.changed_at
FROM history h JOIN top ON top.ticket_id = h.ticket_id LEFT JOIN users u ON u.id = h.user_id
