WITH g AS (
  SELECT seq, count(*) AS copies,
         count(DISTINCT (ts, op, ticket_id, claims, title, description, status_code, priority_code,
                         category_code, location_code, assignee_id, note, content, is_internal)) > 1 AS conflict,
         min(ts) AS ts, min(op) AS op, min(ticket_id) AS ticket_id
  FROM commands GROUP BY seq
)
SELECT seq, copies, conflict, CASE WHEN NOT conflict THEN ts END AS ts,
       CASE WHEN NOT conflict THEN op END AS op, CASE WHEN NOT conflict THEN ticket_id END AS ticket_id
FROM g
