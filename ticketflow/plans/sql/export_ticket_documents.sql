WITH t AS (SELECT DISTINCT * FROM tickets),
h AS (
  SELECT h.ticket_id,
         list({'id': h.id, 'action': h.action, 'description': h.description, 'user_id': h.user_id,
               'user_name': u.full_name, 'old_value': h.old_value, 'new_value': h.new_value,
               'changed_at': h.changed_at} ORDER BY h.changed_at DESC, h.id DESC) AS history
  FROM history h LEFT JOIN users u ON u.id = h.user_id
  GROUP BY h.ticket_id
),
c AS (
  SELECT c.ticket_id,
         list({'id': c.id, 'user_id': c.user_id, 'user_name': u.full_name, 'content': c.content,
               'is_internal': c.is_internal, 'created_at': c.created_at, 'updated_at': c.updated_at}
              ORDER BY c.created_at, c.id) AS comments
  FROM (SELECT DISTINCT * FROM comments) c LEFT JOIN users u ON u.id = c.user_id
  GROUP BY c.ticket_id
)
SELECT t.id, t.title, t.description, s.code AS status, p.code AS priority, g.code AS category,
       l.code AS location,
       CASE WHEN t.reporter_id IS NOT NULL
            THEN {'id': t.reporter_id, 'full_name': r.full_name, 'email': r.email} END AS reporter,
       CASE WHEN t.assignee_id IS NOT NULL
            THEN {'id': t.assignee_id, 'full_name': a.full_name, 'email': a.email} END AS assignee,
       t.created_at, t.updated_at, t.resolved_at,
       coalesce(h.history, []) AS history, coalesce(c.comments, []) AS comments
FROM t
LEFT JOIN statuses s ON s.id = t.status_id
LEFT JOIN priorities p ON p.id = t.priority_id
LEFT JOIN categories g ON g.id = t.category_id
LEFT JOIN locations l ON l.id = t.location_id
LEFT JOIN users r ON r.id = t.reporter_id
LEFT JOIN users a ON a.id = t.assignee_id
LEFT JOIN h ON h.ticket_id = t.id
LEFT JOIN c ON c.ticket_id = t.id
