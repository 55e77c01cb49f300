WITH l AS (SELECT ticket_id, arg_max_null(new_value, (changed_at, id)) AS last_logged
           FROM history WHERE action = 'estado_cambiado' GROUP BY 1),
t AS (SELECT DISTINCT t.id, s.name AS current FROM tickets t LEFT JOIN statuses s ON s.id = t.status_id)
SELECT t.id AS ticket_id, t.current, l.last_logged
FROM t JOIN l ON l.ticket_id = t.id WHERE t.current IS DISTINCT FROM l.last_logged
