-- Count the rows without a parent for every declared foreign key.
WITH parents AS (
    SELECT '_load_id' AS column_name, 'br_completed_loads' AS parent_relation, list(load_id) AS known
    FROM {{br_completed_loads}}
    UNION ALL SELECT 'coin_key', 'dim_coin', list(coin_key) FROM {{dim_coin}}
    UNION ALL SELECT 'date_key', 'dim_date', list(date_key::TEXT) FROM {{dim_date}}
    UNION ALL SELECT 'currency_key', 'dim_currency', list(currency_key) FROM {{dim_currency}}
), children(relation, column_name, tally) AS (
    SELECT 'br_coins_markets', '_load_id', histogram(_load_id) FROM {{br_coins_markets}}
    UNION ALL SELECT 'br_coin_market_chart', '_load_id', histogram(_load_id) FROM {{br_coin_market_chart}}
    UNION ALL SELECT 'br_fx_rates', '_load_id', histogram(_load_id) FROM {{br_fx_rates}}
    UNION ALL SELECT 'fct_coin_price_daily', 'coin_key', histogram(coin_key) FROM {{fct_coin_price_daily}}
    UNION ALL SELECT 'fct_coin_snapshot', 'coin_key', histogram(coin_key) FROM {{fct_coin_snapshot}}
    UNION ALL SELECT 'mart_portfolio_value_daily', 'coin_key', histogram(coin_key)
              FROM {{mart_portfolio_value_daily}}
    UNION ALL SELECT 'mart_coin_performance', 'coin_key', histogram(coin_key) FROM {{mart_coin_performance}}
    UNION ALL SELECT 'fct_coin_price_daily', 'date_key', histogram(date_key::TEXT) FROM {{fct_coin_price_daily}}
    UNION ALL SELECT 'fct_coin_snapshot', 'date_key', histogram(date_key::TEXT) FROM {{fct_coin_snapshot}}
    UNION ALL SELECT 'fct_fx_rate_daily', 'date_key', histogram(date_key::TEXT) FROM {{fct_fx_rate_daily}}
    UNION ALL SELECT 'fct_fx_rate_daily', 'currency_key', histogram(currency_key) FROM {{fct_fx_rate_daily}}
    UNION ALL SELECT 'mart_portfolio_value_daily', 'currency_key', histogram(currency_key)
              FROM {{mart_portfolio_value_daily}}
    UNION ALL SELECT 'mart_portfolio_summary', 'currency_key', histogram(currency_key)
              FROM {{mart_portfolio_summary}}
    UNION ALL SELECT 'mart_coin_performance', 'currency_key', histogram(currency_key)
              FROM {{mart_coin_performance}}
    UNION ALL SELECT 'mart_market_overview', 'currency_key', histogram(currency_key)
              FROM {{mart_market_overview}}
)
SELECT relation, column_name, parent_relation, coalesce(list_sum(map_values(tally)), 0)::BIGINT AS rows_checked,
       coalesce(list_sum(orphans), 0)::BIGINT AS failures, coalesce(len(orphans), 0) AS missing_values
FROM (SELECT *, [entry.value FOR entry IN map_entries(tally) IF list_contains(known, entry.key) IS NOT TRUE] AS orphans
      FROM children JOIN parents USING (column_name))
