WITH c AS (SELECT DISTINCT * FROM commands WHERE op = 'comment'),
p AS (SELECT c.*, CASE WHEN json_valid(claims) AND json_type(claims) = 'OBJECT' THEN json_keys(claims) END AS k FROM c),
a AS (
  SELECT p.*,
         CASE WHEN list_contains(k, 'user_id') THEN claims->>'$.user_id'
              WHEN list_contains(k, 'id') THEN claims->>'$.id'
              WHEN list_contains(k, 'sub') THEN claims->>'$.sub' END AS actor_id,
         coalesce(lower(CASE WHEN list_contains(k, 'role') THEN claims->>'$.role'
                             WHEN list_contains(k, 'tipo_usuario') THEN claims->>'$.tipo_usuario' END)
                  IN ('administrador', 'admin'), false) AS is_admin
  FROM p
),
t AS (SELECT DISTINCT id, reporter_id FROM tickets)
SELECT a.seq, a.ticket_id, a.actor_id AS user_id, a.content, coalesce(a.is_internal, false) AS is_internal,
       a.ts AS created_at
FROM a JOIN t ON t.id = a.ticket_id
WHERE a.actor_id IS NOT NULL AND a.content IS NOT NULL AND a.content <> ''
  AND (a.is_admin OR t.reporter_id = a.actor_id)
