-- Each coin's sensitivity to the market index.
SELECT coin_id, count(*) AS observations, regr_intercept(y, x) AS alpha, regr_slope(y, x) AS beta,
       if(min(y) < max(y), pow(corr(y, x), 2), NULL) AS r_squared
FROM (SELECT coin_id, daily_return_pct AS y, index_return_pct AS x
      FROM {{fct_coin_price_daily}} JOIN {{market_cap_index}} USING (price_date))
WHERE x IS NOT NULL AND y IS NOT NULL
GROUP BY coin_id
HAVING count(*) >= 30 AND min(x) < max(x)
