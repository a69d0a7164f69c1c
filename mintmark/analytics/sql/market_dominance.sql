-- Each day's ten largest coins and their share of the whole market.
SELECT price_date, (row_number() OVER ranking)::INT AS cap_rank, coin_id, market_cap_usd,
       100 * (market_cap_usd / sum(market_cap_usd) OVER (PARTITION BY price_date)) AS dominance_pct,
       100 * (sum(market_cap_usd) OVER ranking / sum(market_cap_usd) OVER (PARTITION BY price_date)) AS cumulative_pct
FROM {{stg_coin_prices_daily}}
WHERE market_cap_usd > 0
WINDOW ranking AS (PARTITION BY price_date ORDER BY market_cap_usd DESC, coin_id)
QUALIFY cap_rank <= 10
