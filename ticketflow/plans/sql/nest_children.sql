WITH t AS (SELECT DISTINCT id FROM tickets),
c AS (SELECT DISTINCT id, ticket_id, created_at FROM comments)
SELECT t.id AS ticket_id,
       coalesce((SELECT list(h.id ORDER BY h.changed_at DESC, h.id DESC) FROM history h WHERE h.ticket_id = t.id), []::BIGINT[]) AS history_ids,
       coalesce((SELECT list(c.id ORDER BY c.created_at, c.id) FROM c WHERE c.ticket_id = t.id), []::BIGINT[]) AS comment_ids
FROM t
