-- The last 30 days of returns of each coin that is eligible for the look-alike search.
WITH fact AS {{fct_coin_price_daily}}, recent AS (
    SELECT coin_id, map(list(age), list(daily_return_pct::DOUBLE)) AS by_age
    FROM (SELECT *, (SELECT max(price_date) FROM fact) - price_date AS age FROM fact)
    WHERE age < 30
    GROUP BY coin_id
    HAVING count(daily_return_pct) >= 20
)
SELECT coin_id, [coalesce(by_age[age], 0) FOR age IN range(30)] AS series
FROM recent
WHERE list_min(series) < list_max(series)
