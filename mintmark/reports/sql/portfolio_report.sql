-- The portfolio's latest value and profit in every currency.
SELECT currency_code, portfolio_value AS value, unrealized_pnl_pct AS pnl_pct, holdings_count
FROM {{portfolio_executive_summary}}
ORDER BY currency_code
