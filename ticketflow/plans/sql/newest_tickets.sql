WITH t AS (SELECT DISTINCT id, title, created_at FROM tickets),
r AS (SELECT CAST(row_number() OVER (ORDER BY created_at DESC, id DESC) AS INTEGER) AS position,
             id, title, created_at FROM t)
SELECT * FROM r WHERE position <= 10
