-- The portfolio summary on its last day.
SELECT * FROM {{mart_portfolio_summary}} QUALIFY price_date = max(price_date) OVER ()
