-- Hourly open, high, low and close bars per coin, kept from a stream of price points.
SELECT coin_id, to_timestamp(floor(price_ts_ms / 3600000) * 3600) AS hour_start,
       arg_min(price_usd, price_ts_ms) AS open_usd, max(price_usd) AS high_usd, min(price_usd) AS low_usd,
       arg_max(price_usd, price_ts_ms) AS close_usd, count(*) AS points
FROM (SELECT DISTINCT ON (coin_id, price_ts_ms) * FROM {{valid_price_points}} ORDER BY ingested_at DESC, price_usd DESC)
GROUP BY ALL
