WITH s AS (
  SELECT ticket_id, new_value AS status_name, changed_at,
         lead(changed_at) OVER (PARTITION BY ticket_id ORDER BY changed_at, id) AS ended_at
  FROM history WHERE action = 'estado_cambiado'
)
SELECT ticket_id, status_name,
       CAST(floor(sum(epoch_us(ended_at) - epoch_us(changed_at)) / 1000000) AS BIGINT) AS seconds,
       count(*) AS spans
FROM s WHERE ended_at IS NOT NULL GROUP BY 1, 2
