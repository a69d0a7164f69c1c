-- Every coin's price, returns, volatility and rank.
SELECT coin_id, symbol, {{shown(latest_price_usd, 2)}} AS price_usd,
       {{shown(COLUMNS('^return_(7|30)d_pct$'), 1)}} AS 'd\1', {{shown(volatility_30d_pct, 1)}} AS vol_30d,
       market_cap_rank AS rank
FROM {{mart_coin_performance}}
WHERE currency_code = 'USD'
ORDER BY rank
