SELECT DISTINCT * FROM (
  SELECT 'tickets' AS "table", 'status_id' AS "column", id AS row_id, CAST(status_id AS BIGINT) AS ref_value
  FROM tickets WHERE status_id IS NOT NULL AND status_id NOT IN (SELECT id FROM statuses)
  UNION ALL
  SELECT 'tickets', 'priority_id', id, CAST(priority_id AS BIGINT)
  FROM tickets WHERE priority_id IS NOT NULL AND priority_id NOT IN (SELECT id FROM priorities)
  UNION ALL
  SELECT 'tickets', 'category_id', id, CAST(category_id AS BIGINT)
  FROM tickets WHERE category_id IS NOT NULL AND category_id NOT IN (SELECT id FROM categories)
  UNION ALL
  SELECT 'history', 'ticket_id', id, ticket_id FROM history
  WHERE ticket_id IS NOT NULL AND ticket_id NOT IN (SELECT id FROM tickets WHERE id IS NOT NULL)
  UNION ALL
  SELECT 'comments', 'ticket_id', id, ticket_id FROM comments
  WHERE ticket_id IS NOT NULL AND ticket_id NOT IN (SELECT id FROM tickets WHERE id IS NOT NULL)
  UNION ALL
  SELECT 'attachments', 'ticket_id', id, ticket_id FROM attachments
  WHERE ticket_id IS NOT NULL AND ticket_id NOT IN (SELECT id FROM tickets WHERE id IS NOT NULL)
)
