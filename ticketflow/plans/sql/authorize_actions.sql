WITH c AS (
  SELECT DISTINCT seq, op, claims FROM commands
), p AS (
  SELECT seq, op, claims,
         CASE WHEN json_valid(claims) AND json_type(claims) = 'OBJECT' THEN json_keys(claims) END AS k
  FROM c
), a AS (
  SELECT seq, op,
         CASE WHEN list_contains(k, 'user_id') THEN claims->>'$.user_id'
              WHEN list_contains(k, 'id') THEN claims->>'$.id'
              WHEN list_contains(k, 'sub') THEN claims->>'$.sub' END AS actor_id,
         lower(CASE WHEN list_contains(k, 'role') THEN claims->>'$.role'
                    WHEN list_contains(k, 'tipo_usuario') THEN claims->>'$.tipo_usuario' END) AS role
  FROM p
)
SELECT seq, op,
       CASE WHEN actor_id IS NULL THEN false
            WHEN op IN ('create', 'comment') THEN true
            WHEN op IN ('update', 'assign', 'set_status', 'delete')
              THEN coalesce(role IN ('administrador', 'admin'), false)
            ELSE false END AS allowed
FROM a
