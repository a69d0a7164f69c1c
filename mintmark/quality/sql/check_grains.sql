-- Count in every silver and gold model the keys that occur more often than its grain allows.
WITH keys(relation, grain, copies) AS (
    SELECT 'stg_coin_prices_daily', 'coin_id, price_date', list(n)
    FROM (SELECT count(*) AS n FROM {{stg_coin_prices_daily}} GROUP BY coin_id, price_date)
    UNION ALL
    SELECT 'stg_coin_snapshots', 'coin_id, snapshot_ts', list(n)
    FROM (SELECT count(*) AS n FROM {{stg_coin_snapshots}} GROUP BY coin_id, snapshot_ts)
    UNION ALL
    SELECT 'stg_fx_rates', 'rate_date, base_currency, quote_currency', list(n)
    FROM (SELECT count(*) AS n FROM {{stg_fx_rates}} GROUP BY rate_date, base_currency, quote_currency)
    UNION ALL
    SELECT 'stg_fx_rates_filled', 'rate_date, quote_currency', list(n)
    FROM (SELECT count(*) AS n FROM {{stg_fx_rates_filled}} GROUP BY rate_date, quote_currency)
    UNION ALL
    SELECT 'dim_coin', 'coin_id', list(n)
    FROM (SELECT count(*) AS n FROM {{dim_coin}} GROUP BY coin_id)
    UNION ALL
    SELECT 'dim_currency', 'currency_code', list(n)
    FROM (SELECT count(*) AS n FROM {{dim_currency}} GROUP BY currency_code)
    UNION ALL
    SELECT 'dim_date', 'date_key', list(n)
    FROM (SELECT count(*) AS n FROM {{dim_date}} GROUP BY date_key)
    UNION ALL
    SELECT 'fct_coin_price_daily', 'coin_id, price_date', list(n)
    FROM (SELECT count(*) AS n FROM {{fct_coin_price_daily}} GROUP BY coin_id, price_date)
    UNION ALL
    SELECT 'fct_coin_snapshot', 'coin_id, snapshot_ts', list(n)
    FROM (SELECT count(*) AS n FROM {{fct_coin_snapshot}} GROUP BY coin_id, snapshot_ts)
    UNION ALL
    SELECT 'fct_fx_rate_daily', 'rate_date, quote_currency', list(n)
    FROM (SELECT count(*) AS n FROM {{fct_fx_rate_daily}} GROUP BY rate_date, quote_currency)
    UNION ALL
    SELECT 'mart_portfolio_value_daily', 'holding_id, price_date, currency_code', list(n)
    FROM (SELECT count(*) AS n FROM {{mart_portfolio_value_daily}} GROUP BY holding_id, price_date, currency_code)
    UNION ALL
    SELECT 'mart_portfolio_summary', 'price_date, currency_code', list(n)
    FROM (SELECT count(*) AS n FROM {{mart_portfolio_summary}} GROUP BY price_date, currency_code)
    UNION ALL
    SELECT 'mart_coin_performance', 'coin_id, currency_code', list(n)
    FROM (SELECT count(*) AS n FROM {{mart_coin_performance}} GROUP BY coin_id, currency_code)
    UNION ALL
    SELECT 'mart_market_overview', 'price_date, currency_code', list(n)
    FROM (SELECT count(*) AS n FROM {{mart_market_overview}} GROUP BY price_date, currency_code)
)
SELECT relation, grain, coalesce(list_sum(copies), 0)::BIGINT AS row_count,
       coalesce(len([n FOR n IN copies IF n > 1]), 0) AS repeated_keys
FROM keys
