WITH texts AS (
  SELECT id AS ticket_id, unnest([title, description]) AS text, true AS public
  FROM (SELECT DISTINCT id, title, description FROM tickets)
  UNION ALL
  SELECT ticket_id, content, NOT is_internal
  FROM (SELECT DISTINCT * FROM comments) WHERE ticket_id IN (SELECT id FROM tickets)
), words AS (
  SELECT lower(unnest(regexp_extract_all(text, '[\p{L}\p{Nd}]+'))) AS word, ticket_id, public FROM texts
)
SELECT word, ticket_id, count(*) AS occurrences, count(*) FILTER (public) AS public_occurrences
FROM words GROUP BY ALL
