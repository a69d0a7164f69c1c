-- The currency dimension.
WITH names(currency_code, name) AS (VALUES
    ('USD', 'US Dollar'), ('EUR', 'Euro'), ('GBP', 'British Pound Sterling'), ('JPY', 'Japanese Yen'),
    ('IDR', 'Indonesian Rupiah'), ('SGD', 'Singapore Dollar'), ('AUD', 'Australian Dollar'), ('CHF', 'Swiss Franc'),
    ('CAD', 'Canadian Dollar'), ('CNY', 'Chinese Yuan'), ('HKD', 'Hong Kong Dollar'), ('INR', 'Indian Rupee'),
    ('KRW', 'South Korean Won'), ('NZD', 'New Zealand Dollar'), ('SEK', 'Swedish Krona'), ('NOK', 'Norwegian Krone'),
    ('DKK', 'Danish Krone'), ('PLN', 'Polish Zloty'), ('BRL', 'Brazilian Real'), ('ZAR', 'South African Rand')
) -- English names of ISO 4217 currency codes
SELECT DISTINCT md5(quote_currency) AS currency_key, quote_currency AS currency_code,
       coalesce(name, quote_currency) AS currency_name, quote_currency = 'USD' AS is_base
FROM {{stg_fx_rates}} LEFT JOIN names ON names.currency_code = quote_currency
