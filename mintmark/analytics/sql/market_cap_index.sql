-- The daily returns of all coins chained into one index weighted by market cap.
WITH fact AS {{fct_coin_price_daily}}, days AS (
    SELECT t.price_date, count(y.coin_id) AS members,
           sum(y.market_cap_usd::DOUBLE * t.daily_return_pct) / sum(y.market_cap_usd) AS index_return_pct
    FROM fact t LEFT JOIN fact y
      ON y.coin_id = t.coin_id AND y.price_date = t.price_date - 1 AND y.market_cap_usd > 0
     AND t.daily_return_pct IS NOT NULL
    GROUP BY t.price_date
)
SELECT *, 100 * product(coalesce(1 + index_return_pct / 100, 1)) OVER (ORDER BY price_date) AS index_level FROM days
