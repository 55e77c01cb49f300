WITH c AS (SELECT DISTINCT seq, ticket_id, claims FROM commands WHERE op = 'delete'),
p AS (SELECT c.*, CASE WHEN json_valid(claims) AND json_type(claims) = 'OBJECT' THEN json_keys(claims) END AS k FROM c),
a AS (
  SELECT ticket_id,
         CASE WHEN list_contains(k, 'user_id') THEN claims->>'$.user_id'
              WHEN list_contains(k, 'id') THEN claims->>'$.id'
              WHEN list_contains(k, 'sub') THEN claims->>'$.sub' END AS actor_id,
         coalesce(lower(CASE WHEN list_contains(k, 'role') THEN claims->>'$.role'
                             WHEN list_contains(k, 'tipo_usuario') THEN claims->>'$.tipo_usuario' END)
                  IN ('administrador', 'admin'), false) AS is_admin
  FROM p
),
d AS (SELECT DISTINCT ticket_id FROM a
      WHERE actor_id IS NOT NULL AND is_admin AND ticket_id IN (SELECT id FROM tickets))
SELECT d.ticket_id,
       (SELECT count(*) FROM history h WHERE h.ticket_id = d.ticket_id) AS history_removed,
       (SELECT count(*) FROM comments x WHERE x.ticket_id = d.ticket_id) AS comments_removed,
       (SELECT count(*) FROM attachments x WHERE x.ticket_id = d.ticket_id) AS attachments_removed
FROM d
