WITH t AS (SELECT DISTINCT * FROM tickets), c AS (SELECT DISTINCT * FROM comments), cells AS (
  SELECT id AS person_id, 'users' AS source, 'self' AS relation, id AS record_id, NULL::BIGINT AS ticket_id,
         created_at AS recorded_at FROM users
  UNION ALL SELECT reporter_id, 'tickets', 'reporter', id::VARCHAR, id, created_at FROM t
  UNION ALL SELECT assignee_id, 'tickets', 'assignee', id::VARCHAR, id, created_at FROM t
  UNION ALL SELECT user_id, 'history', 'author', id::VARCHAR, ticket_id, changed_at FROM history
  UNION ALL SELECT user_id, 'comments', 'author', id::VARCHAR, ticket_id, created_at FROM c
  UNION ALL SELECT user_id, 'attachments', 'author', id::VARCHAR, ticket_id, created_at FROM attachments
)
SELECT * FROM cells WHERE person_id IS NOT NULL
