WITH t AS (
  SELECT DISTINCT ON (t.id) t.id, t.created_at, t.reporter_id, t.title, p.code AS priority, c.code AS category,
         l.code AS location, u.full_name AS assignee
  FROM tickets t LEFT JOIN priorities p ON p.id = t.priority_id LEFT JOIN categories c ON c.id = t.category_id
  LEFT JOIN locations l ON l.id = t.location_id LEFT JOIN users u ON u.id = t.assignee_id
), h AS (
  SELECT * FROM history
  WHERE action IN ('estado_cambiado', 'responsable_asignado', 'titulo_actualizado', 'prioridad_actualizado',
                   'categoria_actualizado', 'ubicacion_actualizado') AND ticket_id IN (SELECT id FROM t)
), v AS (
  SELECT id AS ticket_id, 0 AS version, created_at AS valid_from, reporter_id AS changed_by FROM t
  UNION ALL
  SELECT ticket_id, row_number() OVER (PARTITION BY ticket_id ORDER BY changed_at, id), changed_at, user_id FROM h
), changes AS (
  SELECT ticket_id, action, old_value, new_value,
         row_number() OVER (PARTITION BY ticket_id ORDER BY changed_at, id) AS version FROM h
), fields AS (  -- the change in force at each version, and the first one, of every field
  SELECT v.ticket_id, v.version, action,
         arg_max({'x': new_value}, c.version) FILTER (c.version <= v.version) AS cur,
         max(c.version) FILTER (c.version <= v.version) AS since,
         arg_min({'x': old_value}, c.version) AS start
  FROM v JOIN changes c USING (ticket_id) GROUP BY ALL
), wide AS (
  SELECT ticket_id, version,
         any_value(coalesce(cur, start)) FILTER (action = 'titulo_actualizado') AS title,
         any_value(coalesce(cur, start)) FILTER (action = 'prioridad_actualizado') AS priority,
         any_value(coalesce(cur, start)) FILTER (action = 'categoria_actualizado') AS category,
         any_value(coalesce(cur, start)) FILTER (action = 'ubicacion_actualizado') AS location,
         any_value(coalesce(cur, start)) FILTER (action = 'responsable_asignado') AS assignee,
         any_value(since) FILTER (action = 'responsable_asignado') AS assigned,
         any_value(cur) FILTER (action = 'estado_cambiado') AS status,
         any_value(since) FILTER (action = 'estado_cambiado') AS moved
  FROM fields GROUP BY ALL
)
SELECT ticket_id, version::BIGINT AS version, valid_from,
       lead(valid_from) OVER (PARTITION BY ticket_id ORDER BY version) AS valid_to, changed_by,
       CASE WHEN w.title IS NULL THEN t.title ELSE w.title.x END AS title,
       CASE WHEN (w.status IS NULL OR w.status.x = 'Pendiente') AND w.assigned > coalesce(w.moved, 0) THEN 'Asignada'
            WHEN w.status IS NULL THEN 'Pendiente' ELSE w.status.x END AS status_name,
       CASE WHEN w.priority IS NULL THEN t.priority ELSE w.priority.x END AS priority_code,
       CASE WHEN w.category IS NULL THEN t.category ELSE w.category.x END AS category_code,
       CASE WHEN w.location IS NULL THEN t.location ELSE w.location.x END AS location_code,
       CASE WHEN w.assignee IS NULL THEN t.assignee ELSE w.assignee.x END AS assignee_name
FROM v JOIN t ON t.id = v.ticket_id LEFT JOIN wide w USING (ticket_id, version)
