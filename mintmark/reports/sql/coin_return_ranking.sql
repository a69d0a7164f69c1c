-- All coins by their 30-day return, with the days since each was first priced.
SELECT coin_id, p.symbol, COLUMNS('^(latest_price_usd|.*_(7|30)d_pct)$'),
       ({{as_of}} - first_price_date)::INT AS days_since_first_price
FROM (FROM {{mart_coin_performance}} WHERE currency_code = 'USD') p
JOIN (SELECT coin_id, min(price_date) AS first_price_date FROM {{stg_coin_prices_daily}} GROUP BY ALL) USING (coin_id)
ORDER BY return_30d_pct DESC, coin_id
