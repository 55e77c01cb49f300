-- First page (limit 10) of an administrator's pending, urgent tickets.
WITH t AS (
  SELECT DISTINCT id, title, status_id, priority_id, category_id, reporter_id, assignee_id, created_at
  FROM tickets
  WHERE status_id = (SELECT min(id) FROM statuses WHERE active AND code = 'pendiente')
    AND priority_id = (SELECT min(id) FROM priorities WHERE active AND code = 'urgente')
), n AS (SELECT count(*) AS total FROM t),
page AS (
  SELECT *, CAST(row_number() OVER (ORDER BY created_at DESC, id DESC) AS INTEGER) AS position FROM t
)
SELECT page.position, page.id, page.title, s.code AS status_code, p.code AS priority_code,
       c.code AS category_code, r.full_name AS reporter_name, a.full_name AS assignee_name,
       page.created_at, n.total, 10 < n.total AS has_more
FROM page CROSS JOIN n
LEFT JOIN statuses s ON s.id = page.status_id
LEFT JOIN priorities p ON p.id = page.priority_id
LEFT JOIN categories c ON c.id = page.category_id
LEFT JOIN users r ON r.id = page.reporter_id
LEFT JOIN users a ON a.id = page.assignee_id
WHERE page.position <= 10
