WITH c AS (SELECT DISTINCT seq, op, ticket_id, assignee_id FROM commands WHERE op <> 'create')
SELECT seq, op,
       coalesce(ticket_id IN (SELECT id FROM tickets WHERE id IS NOT NULL), false) AS ticket_exists,
       CASE WHEN op = 'assign' THEN coalesce(assignee_id <> '' AND assignee_id IN (SELECT id FROM users WHERE id IS NOT NULL), false) END AS assignee_exists
FROM c
