-- Each coin's daily volatility with exponentially fading weights over its whole history.
SELECT coin_id, price_date,
       sqrt(list_reduce(squares, lambda variance, square: 0.94 * variance + 0.06 * square)) AS ewma_volatility_pct
FROM (SELECT *, list(pow(daily_return_pct, 2)) OVER (PARTITION BY coin_id ORDER BY price_date) AS squares
      FROM {{fct_coin_price_daily}}
      WHERE daily_return_pct IS NOT NULL)
