-- Trailing returns, volatility and moving averages of every coin on every day.
SELECT coin_id, price_date, {{pct(price_usd, p[8])}} AS return_7d_pct, {{pct(price_usd, p[31])}} AS return_30d_pct,
       {{pct(price_usd, p[91])}} AS return_90d_pct,
       TRY_CAST(list_stddev_samp(r[:30]) AS DECIMAL(18,6)) AS volatility_30d_pct,
       list_avg(p[:7]) AS ma_7d_usd, list_avg(p[:30]) AS ma_30d_usd
FROM (SELECT *, list_reverse(list(price_usd) OVER w) AS p, list_reverse(list(daily_return_pct) OVER w) AS r
      FROM {{fct_coin_price_daily}}
      WINDOW w AS (PARTITION BY coin_id ORDER BY price_date ROWS 90 PRECEDING))
