-- The price points that a later run delivered with another value.
SELECT coin_id, price_ts_ms, count(*) AS versions,
       first(price ORDER BY ingested_at) AS first_price_usd, last(price ORDER BY ingested_at) AS last_price_usd,
       min(ingested_at) AS first_ingested_at, max(ingested_at) AS last_ingested_at
FROM (SELECT coin_id, price_ts_ms, ingested_at, max(price_usd) AS price FROM {{valid_price_points}} GROUP BY ALL)
GROUP BY coin_id, price_ts_ms
HAVING count(DISTINCT price) > 1
