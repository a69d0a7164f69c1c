-- The daily exchange rate fact.
SELECT strftime(rate_date, '%Y%m%d')::INT AS date_key, md5(quote_currency) AS currency_key, *
FROM {{stg_fx_rates_filled}}
