WITH r AS (SELECT DISTINCT user_id, ticket_id FROM comments),
t AS (SELECT DISTINCT id, reporter_id FROM tickets)
SELECT r.user_id, r.ticket_id,
       CASE WHEN t.id IS NULL THEN 'not_found'
            WHEN coalesce(lower(u.role) IN ('administrador', 'admin'), false) OR t.reporter_id = r.user_id THEN 'ok'
            ELSE 'forbidden' END AS outcome
FROM r LEFT JOIN t ON t.id = r.ticket_id LEFT JOIN users u ON u.id = r.user_id
