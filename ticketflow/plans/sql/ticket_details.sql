SELECT t.id, t.title, t.description, s.code AS status_code, s.name AS status_name,
       p.code AS priority_code, p.name AS priority_name, p.level AS priority_level,
       c.code AS category_code, c.name AS category_name, t.reporter_id, t.assignee_id, t.room_id,
       t.created_at, t.updated_at, t.resolved_at
FROM tickets t
JOIN statuses s ON s.id = t.status_id
JOIN priorities p ON p.id = t.priority_id
LEFT JOIN categories c ON c.id = t.category_id
