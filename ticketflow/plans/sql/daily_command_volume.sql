SELECT CAST(timezone('UTC', ts) AS DATE) AS day, op, count(DISTINCT seq) AS commands, count(*) AS deliveries
FROM commands GROUP BY 1, 2
