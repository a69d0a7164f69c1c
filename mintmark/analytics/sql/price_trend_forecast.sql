-- Every coin's recent price trend, projected over the coming week.
WITH lines AS (
    SELECT coin_id, count(*) AS observations, regr_slope(ln(price_usd), price_date - {{as_of}}) AS slope,
           regr_intercept(ln(price_usd), price_date - {{as_of}}) AS intercept, unnest(range(7))::INT AS ahead
    FROM {{stg_coin_prices_daily}}
    WHERE price_date >= {{as_of}} - 30
    GROUP BY coin_id
    HAVING count(*) >= 14
)
SELECT coin_id, {{as_of}} + ahead AS forecast_date, observations, exp(slope) AS daily_growth,
       exp(intercept + slope * ahead) AS forecast_price_usd
FROM lines
