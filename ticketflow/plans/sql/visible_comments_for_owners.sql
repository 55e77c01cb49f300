WITH t AS (SELECT DISTINCT id, reporter_id FROM tickets),
c AS (SELECT DISTINCT id, ticket_id, user_id, content, created_at FROM comments WHERE NOT is_internal)
SELECT t.reporter_id AS reader_id, c.ticket_id, c.id AS comment_id, c.user_id, c.content, c.created_at
FROM c JOIN t ON t.id = c.ticket_id
