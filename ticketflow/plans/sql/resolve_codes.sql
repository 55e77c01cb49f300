WITH c AS (
  SELECT DISTINCT seq, status_code, priority_code, category_code, location_code FROM commands
)
SELECT c.seq,
       (SELECT min(s.id) FROM statuses s WHERE s.active AND s.code = c.status_code) AS status_id,
       (SELECT min(p.id) FROM priorities p WHERE p.active AND p.code = c.priority_code) AS priority_id,
       (SELECT min(g.id) FROM categories g WHERE g.active AND g.code = c.category_code) AS category_id,
       (SELECT min(l.id) FROM locations l WHERE l.active AND l.code = c.location_code) AS location_id
FROM c
