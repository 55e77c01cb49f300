WITH c AS (SELECT DISTINCT * FROM commands WHERE op = 'create'),
p AS (SELECT c.*, CASE WHEN json_valid(claims) AND json_type(claims) = 'OBJECT' THEN json_keys(claims) END AS k FROM c),
a AS (
  SELECT p.*,
         CASE WHEN list_contains(k, 'user_id') THEN claims->>'$.user_id'
              WHEN list_contains(k, 'id') THEN claims->>'$.id'
              WHEN list_contains(k, 'sub') THEN claims->>'$.sub' END AS actor_id
  FROM p
),
v AS (
  SELECT a.*,
         CASE WHEN priority_code IS NULL OR priority_code = ''
              THEN (SELECT min(id) FROM priorities WHERE active AND code = 'media')
              ELSE (SELECT min(x.id) FROM priorities x WHERE x.active AND x.code = a.priority_code) END AS pid,
         (SELECT min(x.id) FROM categories x WHERE x.active AND x.code = a.category_code) AS cid,
         (SELECT min(x.id) FROM locations x WHERE x.active AND x.code = a.location_code) AS lid
  FROM a
  WHERE actor_id IS NOT NULL AND title IS NOT NULL AND length(title) BETWEEN 1 AND 200
    AND description IS NOT NULL AND description <> ''
    AND EXISTS (SELECT 1 FROM statuses WHERE active AND code = 'pendiente')
),
ok AS (SELECT *, row_number() OVER (ORDER BY seq) AS n FROM v WHERE pid IS NOT NULL)
SELECT ok.seq, (SELECT coalesce(max(id), 0) FROM tickets) + ok.n AS id, ok.title, ok.description,
       'pendiente' AS status_code, pr.code AS priority_code, ca.code AS category_code,
       lo.code AS location_code, ok.actor_id AS reporter_id, CAST(NULL AS VARCHAR) AS assignee_id,
       ok.ts AS created_at, CAST(NULL AS TIMESTAMPTZ) AS updated_at, CAST(NULL AS TIMESTAMPTZ) AS resolved_at
FROM ok
LEFT JOIN priorities pr ON pr.id = ok.pid
LEFT JOIN categories ca ON ca.id = ok.cid
LEFT JOIN locations lo ON lo.id = ok.lid
