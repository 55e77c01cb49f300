WITH c AS (SELECT DISTINCT seq, ts FROM commands),
p AS (SELECT seq, ts, max(ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior FROM c)
SELECT seq, ts, epoch_us(prior) - epoch_us(ts) AS lag_us FROM p WHERE ts < prior
