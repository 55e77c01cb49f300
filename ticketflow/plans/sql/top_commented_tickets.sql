WITH c AS (SELECT DISTINCT id, ticket_id FROM comments WHERE ticket_id IN (SELECT id FROM tickets)),
n AS (SELECT ticket_id, count(*) AS comments FROM c GROUP BY 1),
r AS (SELECT CAST(row_number() OVER (ORDER BY comments DESC, ticket_id) AS INTEGER) AS rank, ticket_id, comments FROM n)
SELECT * FROM r WHERE rank <= 20
