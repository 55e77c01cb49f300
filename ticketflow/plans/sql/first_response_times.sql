WITH t AS (SELECT DISTINCT id, reporter_id, created_at FROM tickets),
r AS (SELECT c.ticket_id, arg_min_null(c.user_id, (c.created_at, c.id)) AS responder_id,
             min(c.created_at) AS first_response_at, any_value(t.created_at) AS opened_at
      FROM comments c JOIN t ON t.id = c.ticket_id WHERE c.user_id <> t.reporter_id GROUP BY 1)
SELECT ticket_id, responder_id, first_response_at,
       CAST(floor((epoch_us(first_response_at) - epoch_us(opened_at)) / 1000000) AS BIGINT) AS seconds
FROM r
