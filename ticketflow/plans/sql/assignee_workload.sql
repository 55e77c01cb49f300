WITH t AS (SELECT DISTINCT id, assignee_id, status_id FROM tickets WHERE assignee_id IS NOT NULL),
g AS (SELECT t.assignee_id, s.code AS status_code, count(*) AS tickets
      FROM t LEFT JOIN statuses s ON s.id = t.status_id GROUP BY 1, 2)
SELECT g.assignee_id, u.full_name AS assignee_name, g.status_code, g.tickets
FROM g LEFT JOIN users u ON u.id = g.assignee_id
