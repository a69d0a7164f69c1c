-- Count the nulls in every column that is declared as required.
WITH present AS (
    SELECT 'br_completed_loads' AS relation, count(*) AS row_count, count(load_id) AS load_id
    FROM {{br_completed_loads}}
    UNION ALL BY NAME
    SELECT 'br_coins_markets' AS relation, count(*) AS row_count, count(COLUMNS(['id', '_load_id']))
    FROM {{br_coins_markets}}
    UNION ALL BY NAME
    SELECT 'br_coin_market_chart' AS relation, count(*) AS row_count, count(COLUMNS(['coin_id', '_load_id']))
    FROM {{br_coin_market_chart}}
    UNION ALL BY NAME
    SELECT 'br_fx_rates' AS relation, count(*) AS row_count, count(COLUMNS(['quote', '_load_id'])) FROM {{br_fx_rates}}
    UNION ALL BY NAME
    SELECT 'stg_coin_prices_daily' AS relation, count(*) AS row_count,
           count(COLUMNS(['coin_id', 'price_date', 'price_usd'])) FROM {{stg_coin_prices_daily}}
    UNION ALL BY NAME
    SELECT 'stg_coin_snapshots' AS relation, count(*) AS row_count,
           count(COLUMNS(['coin_id', 'snapshot_ts', 'price_usd'])) FROM {{stg_coin_snapshots}}
    UNION ALL BY NAME
    SELECT 'stg_fx_rates' AS relation, count(*) AS row_count,
           count(COLUMNS(['rate_date', 'quote_currency', 'rate_to_usd'])) FROM {{stg_fx_rates}}
    UNION ALL BY NAME
    SELECT 'stg_fx_rates_filled' AS relation, count(*) AS row_count,
           count(COLUMNS(['rate_date', 'quote_currency', 'rate_to_usd', 'is_filled'])) FROM {{stg_fx_rates_filled}}
    UNION ALL BY NAME
    SELECT 'portfolio_holdings' AS relation, count(*) AS row_count,
           count(COLUMNS(['holding_id', 'coin_id', 'quantity', 'cost_basis_usd'])) FROM portfolio_holdings
    UNION ALL BY NAME
    SELECT 'dim_coin' AS relation, count(*) AS row_count,
           count(COLUMNS(['coin_key', 'coin_id', 'symbol'])) FROM {{dim_coin}}
    UNION ALL BY NAME
    SELECT 'dim_currency' AS relation, count(*) AS row_count,
           count(COLUMNS(['currency_key', 'currency_code', 'is_base'])) FROM {{dim_currency}}
    UNION ALL BY NAME
    SELECT 'dim_date' AS relation, count(*) AS row_count,
           count(COLUMNS(['date_key', 'full_date', 'is_weekend'])) FROM {{dim_date}}
    UNION ALL BY NAME
    SELECT 'fct_coin_price_daily' AS relation, count(*) AS row_count,
           count(COLUMNS(['coin_key', 'date_key', 'price_usd'])) FROM {{fct_coin_price_daily}}
    UNION ALL BY NAME
    SELECT 'fct_coin_snapshot' AS relation, count(*) AS row_count,
           count(COLUMNS(['coin_key', 'date_key', 'price_usd'])) FROM {{fct_coin_snapshot}}
    UNION ALL BY NAME
    SELECT 'fct_fx_rate_daily' AS relation, count(*) AS row_count,
           count(COLUMNS(['currency_key', 'date_key', 'rate_to_usd', 'is_filled'])) FROM {{fct_fx_rate_daily}}
    UNION ALL BY NAME
    SELECT 'mart_portfolio_value_daily' AS relation, count(*) AS row_count,
           count(COLUMNS(['coin_key', 'currency_key', 'position_value_usd', 'position_value_local']))
    FROM {{mart_portfolio_value_daily}}
    UNION ALL BY NAME
    SELECT 'mart_portfolio_summary' AS relation, count(*) AS row_count,
           count(COLUMNS(['currency_key', 'total_value_local', 'holdings_count'])) FROM {{mart_portfolio_summary}}
    UNION ALL BY NAME
    SELECT 'mart_coin_performance' AS relation, count(*) AS row_count,
           count(COLUMNS(['coin_key', 'currency_key', 'latest_price_usd'])) FROM {{mart_coin_performance}}
    UNION ALL BY NAME
    SELECT 'mart_market_overview' AS relation, count(*) AS row_count,
           count(COLUMNS(['currency_key', 'tracked_coins'])) FROM {{mart_market_overview}}
)
SELECT relation, column_name, row_count, row_count - filled AS failures
FROM present UNPIVOT (filled FOR column_name IN (COLUMNS(* EXCLUDE (relation, row_count))))
