-- The three established coins with the best 30-day return, priced in rupiah.
SELECT coin_id, symbol, coin_name, {{shown(latest_price_local, 2)}} AS price_idr,
       {{shown(return_30d_pct, 2)}} AS return_30d_pct, days_of_history
FROM {{mart_coin_performance}} coins
WHERE currency_code = 'IDR' AND days_of_history >= 90 AND coins.return_30d_pct IS NOT NULL
ORDER BY coins.return_30d_pct DESC, coin_id
LIMIT 3
