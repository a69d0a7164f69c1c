-- USD rates carried forward onto every day that has a coin price.
WITH days AS (SELECT DISTINCT price_date FROM {{stg_coin_prices_daily}})
SELECT price_date AS rate_date, base_currency, quote_currency, arg_max(rate_to_usd, r.rate_date) AS rate_to_usd,
       max(r.rate_date) < price_date AS is_filled
FROM days JOIN {{stg_fx_rates}} r ON r.rate_date <= price_date
WHERE base_currency = 'USD' AND r.rate_date IN (SELECT price_date FROM days)
GROUP BY price_date, base_currency, quote_currency
