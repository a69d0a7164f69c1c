-- Advancing and declining coins, totals and top movers on the latest 30 market days.
SELECT price_date, COLUMNS('_coins$'), {{shown(100 * advancing_coins / tracked_coins, 1)}} AS advancing_ratio_pct,
       {{shown(COLUMNS('^(.*_daily_return_pct)$'), 2)}} AS 'market_\1',
       {{shown(total_market_cap_usd * 0.000000001, 2)}} AS total_market_cap_billions_usd,
       {{shown(total_volume_usd * 0.000001, 2)}} AS total_volume_millions_usd,
       top_gainer_coin_id, {{shown(top_gainer_return_pct, 2)}} AS top_gainer_return_pct,
       top_loser_coin_id, {{shown(top_loser_return_pct, 2)}} AS top_loser_return_pct
FROM {{mart_market_overview}}
WHERE currency_code = 'USD'
ORDER BY price_date DESC
LIMIT 30
