-- The portfolio's latest value, cost, profit and daily change in every currency.
SELECT price_date AS as_of_date, currency_code, currency_name, holdings_count,
       {{shown(total_value_local, 2)}} AS portfolio_value, {{shown(total_cost_basis_local, 2)}} AS cost_basis,
       {{shown(total_unrealized_pnl_local, 2)}} AS unrealized_pnl,
       {{shown(COLUMNS('^(?:total_)?(.*_pct)$'), 2)}} AS '\1', has_filled_rate AS fx_rate_forward_filled
FROM {{latest_portfolio_totals}}
ORDER BY currency_code
