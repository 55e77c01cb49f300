WITH c AS (
  SELECT DISTINCT seq, claims FROM commands
), p AS (
  SELECT seq, claims,
         CASE WHEN json_valid(claims) AND json_type(claims) = 'OBJECT' THEN json_keys(claims) END AS k
  FROM c
), a AS (
  SELECT seq,
         CASE WHEN k IS NOT NULL THEN
           CASE WHEN list_contains(k, 'user_id') THEN claims->>'$.user_id'
                WHEN list_contains(k, 'id') THEN claims->>'$.id'
                WHEN list_contains(k, 'sub') THEN claims->>'$.sub' END END AS actor_id,
         CASE WHEN k IS NOT NULL THEN
           lower(CASE WHEN list_contains(k, 'role') THEN claims->>'$.role'
                      WHEN list_contains(k, 'tipo_usuario') THEN claims->>'$.tipo_usuario'
                      ELSE '' END) END AS role,
         CASE WHEN k IS NOT NULL THEN
           CASE WHEN list_contains(k, 'email') THEN claims->>'$.email' ELSE '' END END AS email,
         CASE WHEN k IS NOT NULL THEN
           CASE WHEN list_contains(k, 'full_name') THEN claims->>'$.full_name'
                WHEN list_contains(k, 'name') THEN claims->>'$.name' END END AS full_name
  FROM p
)
SELECT seq, actor_id, role, email, full_name, actor_id IS NOT NULL AS authenticated FROM a
