-- Create commands at active places by known people, counted per place and hour.
WITH parsed AS (
  SELECT DISTINCT seq, ts, location_code,
         CASE WHEN json_valid(claims) AND json_type(claims) = 'OBJECT' THEN claims::JSON END AS c
  FROM commands WHERE op = 'create'),
reports AS (
  SELECT seq, date_trunc('hour', ts) AS hour, location_code,
         CASE WHEN list_contains(json_keys(c), 'user_id') THEN c ->> '$.user_id'
              WHEN list_contains(json_keys(c), 'id') THEN c ->> '$.id'
              WHEN list_contains(json_keys(c), 'sub') THEN c ->> '$.sub' END AS actor
  FROM parsed WHERE location_code IN (SELECT code FROM locations WHERE active))
SELECT location_code, hour, count(DISTINCT actor) AS reporters, count(DISTINCT seq) AS reports
FROM reports WHERE actor IS NOT NULL
GROUP BY location_code, hour HAVING count(DISTINCT actor) >= 2
