SELECT h.ticket_id, count(*) AS reopenings, max(h.changed_at) AS last_reopened_at
FROM history h
WHERE h.action = 'estado_cambiado'
  AND h.old_value IN (SELECT name FROM statuses WHERE code IN ('resuelta', 'cerrada', 'cancelada'))
  AND h.new_value IN (SELECT name FROM statuses WHERE code NOT IN ('resuelta', 'cerrada', 'cancelada'))
  AND h.ticket_id IN (SELECT id FROM tickets)
GROUP BY h.ticket_id
