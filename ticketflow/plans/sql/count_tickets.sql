-- An administrator's pending, urgent tickets.
SELECT count(DISTINCT id) AS total FROM tickets
WHERE status_id = (SELECT min(id) FROM statuses WHERE active AND code = 'pendiente')
  AND priority_id = (SELECT min(id) FROM priorities WHERE active AND code = 'urgente')
