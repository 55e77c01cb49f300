SELECT 'history' AS "table", count(*) FILTER (WHERE ticket_id NOT IN (SELECT id FROM tickets) OR ticket_id IS NULL) AS rows_removed,
       count(*) FILTER (WHERE ticket_id IN (SELECT id FROM tickets)) AS rows_left FROM history
UNION ALL
SELECT 'comments', count(*) FILTER (WHERE ticket_id NOT IN (SELECT id FROM tickets) OR ticket_id IS NULL),
       count(*) FILTER (WHERE ticket_id IN (SELECT id FROM tickets)) FROM comments
UNION ALL
SELECT 'attachments', count(*) FILTER (WHERE ticket_id NOT IN (SELECT id FROM tickets) OR ticket_id IS NULL),
       count(*) FILTER (WHERE ticket_id IN (SELECT id FROM tickets)) FROM attachments
