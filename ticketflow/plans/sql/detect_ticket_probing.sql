WITH p AS (
  SELECT DISTINCT seq, op, ts, ticket_id, claims,
         CASE WHEN json_valid(claims) AND json_type(claims) = 'OBJECT' THEN json_keys(claims) END AS k
  FROM commands
), a AS (
  SELECT op, ts, ticket_id,
         CASE WHEN list_contains(k, 'user_id') THEN claims->>'$.user_id'
              WHEN list_contains(k, 'id') THEN claims->>'$.id'
              WHEN list_contains(k, 'sub') THEN claims->>'$.sub' END AS actor_id,
         lower(CASE WHEN list_contains(k, 'role') THEN claims->>'$.role'
                    WHEN list_contains(k, 'tipo_usuario') THEN claims->>'$.tipo_usuario' END) AS role
  FROM p
), attempts AS (
  SELECT actor_id, a.ticket_id, ts FROM a
  WHERE op <> 'create' AND actor_id IS NOT NULL AND ticket_id IS NOT NULL
    AND coalesce(role, '') NOT IN ('administrador', 'admin')
    AND NOT EXISTS (SELECT 1 FROM tickets t WHERE t.id = a.ticket_id AND t.reporter_id = a.actor_id)
), spans AS (
  SELECT s.actor_id, s.ts, count(DISTINCT e.ticket_id) AS n
  FROM (SELECT DISTINCT actor_id, ts FROM attempts) s
  JOIN attempts e ON e.actor_id = s.actor_id AND e.ts BETWEEN s.ts AND s.ts + INTERVAL 24 HOUR
  GROUP BY ALL
), most AS (
  SELECT actor_id, max(n) AS most_tickets, arg_min(ts, (-n, ts)) AS first_at FROM spans GROUP BY ALL
)
SELECT actor_id, most_tickets, first_at, count(*) AS attempts, count(DISTINCT ticket_id) AS tickets
FROM most JOIN attempts USING (actor_id) WHERE most_tickets >= 3 GROUP BY ALL
