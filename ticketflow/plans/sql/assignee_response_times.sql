WITH waits AS (
  SELECT a.id, a.new_value AS assignee,
         (SELECT arg_min(epoch_us(s.changed_at), (s.changed_at, s.id)) FROM history s
          WHERE s.ticket_id = a.ticket_id AND s.action = 'estado_cambiado' AND (s.changed_at, s.id) > (a.changed_at, a.id))
         - epoch_us(a.changed_at) AS wait
  FROM history a WHERE a.action = 'responsable_asignado')
SELECT assignee, count(*) AS assignments, count(wait) AS answered,
       avg(wait) / 1e6 AS mean_seconds, median(wait) / 1e6 AS median_seconds
FROM waits GROUP BY assignee
