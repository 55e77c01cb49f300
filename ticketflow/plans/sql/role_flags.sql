WITH c AS (
  SELECT DISTINCT seq, claims FROM commands
), p AS (
  SELECT seq, claims,
         CASE WHEN json_valid(claims) AND json_type(claims) = 'OBJECT' THEN json_keys(claims) END AS k
  FROM c
), r AS (
  SELECT seq, lower(CASE WHEN list_contains(k, 'role') THEN claims->>'$.role'
                         WHEN list_contains(k, 'tipo_usuario') THEN claims->>'$.tipo_usuario' END) AS role
  FROM p
)
SELECT seq, coalesce(role IN ('administrador', 'admin'), false) AS is_admin,
       coalesce(role IN ('tecnico', 'administrador', 'admin'), false) AS is_technician
FROM r
