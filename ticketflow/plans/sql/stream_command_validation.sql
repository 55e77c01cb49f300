WITH c AS (SELECT DISTINCT * FROM commands),
p AS (SELECT c.*, CASE WHEN json_valid(claims) AND json_type(claims) = 'OBJECT' THEN json_keys(claims) END AS k FROM c),
a AS (
  SELECT p.*,
         CASE WHEN list_contains(k, 'user_id') THEN claims->>'$.user_id'
              WHEN list_contains(k, 'id') THEN claims->>'$.id'
              WHEN list_contains(k, 'sub') THEN claims->>'$.sub' END AS actor_id
  FROM p
),
e AS (
  SELECT seq, op, actor_id,
         CASE WHEN op = 'create' THEN title IS NULL OR length(title) NOT BETWEEN 1 AND 200
                                      OR description IS NULL OR description = ''
              WHEN op = 'update' THEN coalesce(length(title) NOT BETWEEN 1 AND 200, false)
                                      OR coalesce(description = '', false)
              WHEN op = 'assign' THEN assignee_id IS NULL
              WHEN op = 'set_status' THEN status_code IS NULL
              WHEN op = 'comment' THEN content IS NULL OR content = ''
              WHEN op = 'delete' THEN false
              ELSE true END AS broken
  FROM a
)
SELECT seq, op, CASE WHEN actor_id IS NULL THEN 'unauthenticated' ELSE 'invalid' END AS reason
FROM e WHERE actor_id IS NULL OR broken
