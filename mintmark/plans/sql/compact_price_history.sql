-- The landed price history after it is rewritten to one trusted row per coin and instant.
SELECT DISTINCT ON (coin_id, price_ts_ms) *
FROM {{br_coin_market_chart}}
ORDER BY _ingested_at DESC, _load_id DESC, price_usd DESC, market_cap_usd DESC, total_volume_usd DESC, price_date DESC
