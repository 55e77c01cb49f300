WITH t AS (SELECT DISTINCT id, category_id FROM tickets)
SELECT t.category_id, count(DISTINCT c.user_id) AS people
FROM comments c JOIN t ON t.id = c.ticket_id GROUP BY 1
