-- The result of every declared data test.
SELECT *, if(failures = 0, 'pass', 'fail') AS status
FROM (
    SELECT 'not_null' AS test_kind, relation, column_name, failures FROM {{check_not_null}}
    UNION ALL SELECT 'unique', relation, column_name, failures FROM {{check_unique}}
    UNION ALL SELECT 'relationships', relation, column_name, failures FROM {{check_relationships}}
    UNION ALL SELECT 'accepted_values', 'dim_currency', 'currency_code', count(*) FROM {{dim_currency}}
              WHERE currency_code NOT IN ('USD', 'EUR', 'GBP', 'JPY', 'IDR', 'SGD', 'AUD', 'CHF', 'CAD')
    UNION ALL SELECT 'no_future_dates', 'fct_coin_price_daily', 'price_date', count(*) FROM {{fct_coin_price_daily}}
              WHERE price_date >= {{as_of}}
)
