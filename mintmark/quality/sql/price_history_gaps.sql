-- The missing days inside each coin's history, where rows back no longer mean days back.
SELECT coin_id, price_date + 1 AS gap_start,
       lead(price_date) OVER (PARTITION BY coin_id ORDER BY price_date) - 1 AS gap_end,
       (gap_end - price_date)::INT AS missing_days
FROM {{stg_coin_prices_daily}}
QUALIFY missing_days > 0
