-- How closely every coin's daily returns follow each of the ten largest coins.
WITH fact AS {{fct_coin_price_daily}}, leaders AS (
    SELECT coin_id FROM fact WHERE price_date = (SELECT max(price_date) FROM fact) AND market_cap_usd > 0
    ORDER BY market_cap_usd DESC, coin_id LIMIT 10
), moves AS (SELECT coin_id, price_date, daily_return_pct AS r FROM fact WHERE r IS NOT NULL)
SELECT c.coin_id, l.coin_id AS leader_id, count(*) AS common_days,
       if(min(c.r) < max(c.r) AND min(l.r) < max(l.r), corr(c.r, l.r), NULL) AS correlation
FROM moves c JOIN moves l ON c.price_date = l.price_date AND c.coin_id != l.coin_id
WHERE l.coin_id IN (FROM leaders)
GROUP BY c.coin_id, l.coin_id
HAVING count(*) >= 30
