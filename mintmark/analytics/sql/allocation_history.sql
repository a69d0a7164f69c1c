-- How the portfolio's USD value is split between coins on every day.
SELECT *, 100 * (value_usd / nullif(sum(value_usd) OVER (PARTITION BY price_date), 0)) AS allocation_pct
FROM (SELECT price_date, coin_id, count(*) AS lots, sum(position_value_usd) AS value_usd,
             sum(cost_basis_usd) AS cost_basis_usd
      FROM {{mart_portfolio_value_daily}}
      WHERE currency_code = 'USD'
      GROUP BY ALL)
