WITH t AS (SELECT DISTINCT id, created_at FROM tickets),
r AS (SELECT row_number() OVER (ORDER BY created_at DESC, id DESC) AS position, id, created_at FROM t)
SELECT * FROM r WHERE position <= 10
