WITH stamps AS (
  SELECT id AS ticket_id, unnest([created_at, updated_at, resolved_at]) AS moment FROM tickets
  UNION ALL SELECT ticket_id, changed_at FROM history
  UNION ALL SELECT ticket_id, unnest([created_at, updated_at]) FROM comments
  UNION ALL SELECT ticket_id, created_at FROM attachments),
last AS (SELECT ticket_id, max(moment) AS last_activity_at FROM stamps GROUP BY ticket_id)
SELECT ticket_id, last_activity_at,
       (SELECT count(*) FROM history h WHERE h.ticket_id = last.ticket_id) AS history_rows,
       (SELECT count(*) FROM comments c WHERE c.ticket_id = last.ticket_id) AS comment_rows,
       (SELECT count(*) FROM attachments a WHERE a.ticket_id = last.ticket_id) AS attachment_rows
FROM last
WHERE ticket_id IN (SELECT t.id FROM tickets t JOIN statuses s ON s.id = t.status_id WHERE s.code IN ('cerrada', 'cancelada'))
  AND last_activity_at < (SELECT max(changed_at) FROM history) - INTERVAL 8760 HOUR
