-- Each coin's and currency's fact rows and fetch plan around a daily run that lands only what is tracked.
WITH listed AS {{tracked_entries}}, stored_fact AS {{fct_coin_price_daily}},
plan_before AS {{fetch_window_plan@2024-03-04}},
coins AS (SELECT entry FROM listed WHERE kind = 'coins'), codes AS (SELECT entry FROM listed WHERE kind = 'currencies'),
new_history AS (
    FROM {{ingest_price_history}} SEMI JOIN coins ON entry = lower(trim(coin_id, ' '))
    UNION ALL FROM coin_market_chart_raw ANTI JOIN coins ON entry = lower(trim(coin_id, ' '))
), new_snapshots AS (
    FROM {{ingest_market_snapshots}} SEMI JOIN coins ON entry = lower(trim(id, ' '))
    UNION ALL FROM coins_markets_raw ANTI JOIN coins ON entry = lower(trim(id, ' '))
), new_rates AS (
    FROM {{ingest_fx_rates}} SEMI JOIN codes ON entry = upper(trim(quote, ' '))
    UNION ALL FROM fx_rates_raw ANTI JOIN codes ON entry = upper(trim(quote, ' '))
), new_loads AS {{ledger_after_landing}}
SELECT * FROM (
    WITH coin_market_chart_raw AS (FROM new_history), coins_markets_raw AS (FROM new_snapshots),
    fx_rates_raw AS (FROM new_rates), load_ledger AS (FROM new_loads), facts AS (
        SELECT 'coins' AS kind, coin_id AS entry, count(*) AS total FROM {{updated_price_fact}} GROUP BY ALL
        UNION ALL SELECT 'currencies', quote_currency, count(*) FROM {{fct_fx_rate_daily@2024-03-04}} GROUP BY ALL
    ), activity AS (SELECT 'coins' AS kind, coin_id AS entry, is_active FROM {{dim_coin@2024-03-04}})
    SELECT kind, entry, plan_after.window_days IS NOT NULL AS is_tracked, coalesce(total, 0) AS fact_rows, is_active,
           plan_before.catch_up_days AS catch_up_days_before, plan_after.last_date, plan_after.window_days,
           plan_after.catch_up_days
    FROM plan_before JOIN {{fetch_window_plan@2024-03-04}} plan_after USING (kind, entry)
    FULL JOIN facts USING (kind, entry) LEFT JOIN activity USING (kind, entry)
)
