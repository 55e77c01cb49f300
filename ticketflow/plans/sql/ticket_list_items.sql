WITH t AS (SELECT DISTINCT id, title, status_id, priority_id, category_id, reporter_id, assignee_id, created_at FROM tickets)
SELECT t.id, t.title,
       CASE WHEN s.id IS NOT NULL THEN {'id': s.id, 'code': s.code, 'name': s.name} END AS status,
       CASE WHEN p.id IS NOT NULL THEN {'id': p.id, 'code': p.code, 'name': p.name} END AS priority,
       CASE WHEN c.id IS NOT NULL THEN {'id': c.id, 'code': c.code, 'name': c.name} END AS category,
       CASE WHEN t.reporter_id IS NOT NULL THEN {'id': t.reporter_id, 'full_name': r.full_name, 'email': r.email} END AS reporter,
       CASE WHEN t.assignee_id IS NOT NULL THEN {'id': t.assignee_id, 'full_name': a.full_name, 'email': a.email} END AS assignee,
       t.created_at
FROM t
LEFT JOIN statuses s ON s.id = t.status_id
LEFT JOIN priorities p ON p.id = t.priority_id
LEFT JOIN categories c ON c.id = t.category_id
LEFT JOIN users r ON r.id = t.reporter_id
LEFT JOIN users a ON a.id = t.assignee_id
