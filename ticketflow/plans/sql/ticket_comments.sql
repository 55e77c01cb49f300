-- The most-commented existing ticket (distinct comments, smallest id on ties), read by its
-- reporter, who is not an administrator: internal comments are left out.
WITH ex AS (SELECT DISTINCT id, reporter_id FROM tickets),
c AS (SELECT DISTINCT * FROM comments),
top AS (SELECT c.ticket_id FROM c JOIN ex ON ex.id = c.ticket_id
        GROUP BY 1 ORDER BY count(*) DESC, c.ticket_id LIMIT 1)
SELECT 'ok' AS outcome,
       CAST(row_number() OVER (ORDER BY c.created_at, c.id) AS INTEGER) AS position,
       c.id, c.user_id, u.full_name AS user_name, u.email AS user_email, c.content, c.is_internal, c.created_at
FROM c JOIN top ON top.ticket_id = c.ticket_id LEFT JOIN users u ON u.id = c.user_id
WHERE NOT c.is_internal
