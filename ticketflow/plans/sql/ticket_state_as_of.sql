-- As of halfway between the first and the last audit entry.
WITH m AS (
  SELECT make_timestamptz(epoch_us(min(changed_at)) + CAST(floor((epoch_us(max(changed_at)) - epoch_us(min(changed_at))) / 2) AS BIGINT)) AS as_of
  FROM history
),
h AS (SELECT h.* FROM history h, m WHERE h.changed_at <= m.as_of
      AND h.ticket_id IN (SELECT id FROM tickets WHERE id IS NOT NULL)),
c AS (SELECT ticket_id, min(changed_at) AS created FROM h WHERE action = 'creada' GROUP BY 1),
s AS (SELECT ticket_id, arg_max_null(new_value, (changed_at, id)) AS v, max(changed_at) AS t
      FROM h WHERE action = 'estado_cambiado' GROUP BY 1)
SELECT c.ticket_id, CASE WHEN s.ticket_id IS NULL THEN 'Pendiente' ELSE s.v END AS status_name, coalesce(s.t, c.created) AS last_change_at
FROM c LEFT JOIN s ON s.ticket_id = c.ticket_id
