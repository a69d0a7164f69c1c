-- Every trusted version of a price point that has a positive price.
SELECT lower(trim(coin_id, ' ')) AS coin_id, price_date, price_ts_ms, price_usd, market_cap_usd, total_volume_usd,
       _ingested_at AS ingested_at
FROM {{br_coin_market_chart}}
WHERE price_usd > 0
