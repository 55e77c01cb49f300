WITH t AS (
  SELECT DISTINCT k.id, k.created_at, l.building FROM tickets k LEFT JOIN locations l ON l.id = k.location_id),
h AS (SELECT * FROM history WHERE ticket_id IN (SELECT id FROM t)),
span AS (SELECT min(moment) AS low, max(moment) AS high FROM (SELECT created_at AS moment FROM t UNION ALL SELECT changed_at FROM h)),
months AS (
  SELECT unnest(generate_series(date_trunc('month', low)::TIMESTAMP, high::TIMESTAMP, INTERVAL 1 MONTH)) AS month FROM span),
resolved AS (
  SELECT DISTINCT ticket_id, date_trunc('month', changed_at) AS month FROM h WHERE action = 'estado_cambiado' AND new_value = 'Resuelta'),
last AS (
  SELECT m.month, h.ticket_id, arg_max(coalesce(h.new_value, ''), (h.changed_at, h.id)) AS status
  FROM months m JOIN h ON h.action = 'estado_cambiado' AND h.changed_at < m.month + INTERVAL 1 MONTH GROUP BY ALL)
SELECT m.month::DATE AS month, t.building,
       count(*) FILTER (date_trunc('month', t.created_at) = m.month) AS opened,
       count(r.ticket_id) AS resolved,
       count(*) FILTER (t.created_at < m.month + INTERVAL 1 MONTH
                        AND coalesce(l.status, '') NOT IN ('Resuelta', 'Cerrada', 'Cancelada')) AS open_at_end
FROM months m CROSS JOIN t
LEFT JOIN resolved r ON r.ticket_id = t.id AND r.month = m.month
LEFT JOIN last l ON l.ticket_id = t.id AND l.month = m.month
GROUP BY m.month, t.building
