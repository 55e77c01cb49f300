WITH t AS (SELECT DISTINCT id, reporter_id, created_at FROM tickets),
u AS (SELECT id AS requester_id, coalesce(lower(role) IN ('administrador', 'admin'), false) AS admin
      FROM users WHERE active),
seen AS (
  SELECT u.requester_id, t.id, t.created_at FROM u JOIN t ON u.admin OR t.reporter_id = u.requester_id
),
r AS (
  SELECT requester_id, CAST(row_number() OVER (PARTITION BY requester_id ORDER BY created_at DESC, id DESC) AS INTEGER) AS position,
         id AS ticket_id, count(*) OVER (PARTITION BY requester_id) AS total
  FROM seen
)
SELECT requester_id, position, ticket_id, total FROM r WHERE position <= 10
