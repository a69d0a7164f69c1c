-- Count the repeated values in every column that is declared as unique. No fact is involved, so none is built.
WITH cells AS (
    SELECT 'br_completed_loads' AS relation, 'load_id' AS column_name, load_id AS value FROM {{br_completed_loads}}
    UNION ALL SELECT 'portfolio_holdings', 'holding_id', holding_id::TEXT FROM portfolio_holdings
    UNION ALL SELECT 'dim_coin', unnest(['coin_key', 'coin_id']), unnest([coin_key, coin_id]) FROM {{dim_coin}}
    UNION ALL SELECT 'dim_currency', unnest(['currency_key', 'currency_code']), unnest([currency_key, currency_code])
              FROM {{dim_currency}}
    UNION ALL SELECT 'dim_date', unnest(['date_key', 'full_date']), unnest([date_key::TEXT, full_date::TEXT])
              FROM {{dim_date}}
    UNION ALL SELECT relation, unnest(column_names), NULL FROM (VALUES -- so that an empty relation is listed too
        ('br_completed_loads', ['load_id']), ('portfolio_holdings', ['holding_id']),
        ('dim_coin', ['coin_key', 'coin_id']),
        ('dim_currency', ['currency_key', 'currency_code']), ('dim_date', ['date_key', 'full_date'])
    ) declared(relation, column_names)
)
SELECT relation, column_name, count(value) AS distinct_values, count(*) FILTER (n > 1) AS failures,
       coalesce(sum(n) FILTER (n > 1), 0)::BIGINT AS failing_rows
FROM (SELECT *, count(value) AS n FROM cells GROUP BY ALL)
GROUP BY ALL
