-- All pairs of coins whose recent returns move almost identically.
WITH moves AS (SELECT coin_id, unnest(range(30)) AS age, unnest(series) AS r FROM {{recent_return_series}})
SELECT a.coin_id AS coin_a, b.coin_id AS coin_b, corr(a.r, b.r) AS correlation
FROM moves a JOIN moves b ON a.age = b.age AND a.coin_id < b.coin_id
GROUP BY ALL
HAVING correlation >= 0.95
