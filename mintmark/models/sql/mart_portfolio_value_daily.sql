-- Every lot valued on every day it was held, in every currency.
SELECT holding_id, p.coin_key, currency_key, date_key, coin_id, symbol, name AS coin_name, price_date,
       quote_currency AS currency_code, currency_name, quantity, acquired_date, price_usd,
       {{worth(quantity, price_usd)}} AS position_value_usd, cost_basis_usd, rate_to_usd,
       is_filled AS is_filled_rate, daily_return_pct,
       {{local(price_usd, rate_to_usd)}} AS price_local,
       {{local(position_value_usd, rate_to_usd)}} AS position_value_local,
       {{local(cost_basis_usd, rate_to_usd)}} AS cost_basis_local,
       TRY(position_value_usd - cost_basis_usd) AS unrealized_pnl_usd,
       {{pct(position_value_usd, cost_basis_usd)}} AS unrealized_pnl_pct
FROM {{portfolio_lots}}
JOIN {{fct_coin_price_daily}} p USING (coin_id)
JOIN {{fct_fx_rate_daily}} USING (date_key)
LEFT JOIN {{dim_coin}} USING (coin_id)
LEFT JOIN {{dim_currency}} USING (currency_key)
WHERE price_date >= acquired_date
