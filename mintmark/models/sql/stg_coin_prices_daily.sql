-- One trusted, positive price per coin and closed day.
SELECT DISTINCT ON (coin_id, price_date) *
FROM {{valid_price_points}}
WHERE price_date < {{as_of}}
ORDER BY ingested_at DESC, price_ts_ms DESC, price_usd DESC, market_cap_usd DESC, total_volume_usd DESC
