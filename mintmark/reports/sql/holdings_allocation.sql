-- Each lot's latest USD value, profit and share of the portfolio.
WITH held AS (SELECT * FROM {{mart_portfolio_value_daily}} QUALIFY price_date = max(price_date) OVER ())
SELECT holding_id, symbol, coin_name, {{shown(quantity, 4)}} AS quantity_held, acquired_date,
       {{shown(COLUMNS('^((?:price|position_value|cost_basis)_usd|unrealized_pnl_.*)$'), 2)}} AS '\1',
       TRY_CAST(100 * (held.position_value_usd / nullif(sum(held.position_value_usd) OVER (), 0)) AS DECIMAL(38,2))
           AS allocation_pct
FROM held
WHERE currency_code = 'USD'
ORDER BY held.position_value_usd DESC
