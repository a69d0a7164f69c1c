-- Price, size, trailing returns and volatility of all coins in rank order.
SELECT coin_id, market_cap_rank, symbol, coin_name, {{shown(latest_price_usd, 4)}} AS price_usd,
       {{shown(market_cap_usd * 0.000000001, 2)}} AS market_cap_billions_usd,
       {{shown(total_volume_usd * 0.000001, 2)}} AS volume_24h_millions_usd,
       {{shown(COLUMNS('^(.*_pct)$'), 2)}} AS '\1', days_of_history
FROM {{mart_coin_performance}}
WHERE currency_code = 'USD'
ORDER BY coalesce(market_cap_rank, 999), market_cap_usd DESC
