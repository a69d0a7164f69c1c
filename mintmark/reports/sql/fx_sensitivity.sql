-- The portfolio's latest value in each currency, next to the exchange rate behind it.
SELECT currency_code, currency_name, currency_code = 'USD' AS is_base, {{shown(rate_to_usd, 6)}} AS fx_rate_to_usd,
       {{shown(total_value_local, 2)}} AS portfolio_value_local,
       {{shown(COLUMNS('^total_(cost_basis_local|unrealized_pnl_(?:local|pct))$'), 2)}} AS '\1',
       is_filled AS is_rate_carried_forward
FROM {{latest_portfolio_totals}} JOIN {{fct_fx_rate_daily}} USING (date_key, currency_key)
ORDER BY is_base DESC, currency_code
