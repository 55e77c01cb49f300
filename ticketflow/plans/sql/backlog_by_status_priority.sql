WITH t AS (SELECT DISTINCT id, status_id, priority_id FROM tickets)
SELECT s.code AS status_code, p.code AS priority_code, count(*) AS tickets
FROM t LEFT JOIN statuses s ON s.id = t.status_id LEFT JOIN priorities p ON p.id = t.priority_id
GROUP BY 1, 2
