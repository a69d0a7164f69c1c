-- The portfolio summary after the daily job has landed the waiting responses and updated the warehouse.
WITH stored_fact AS {{fct_coin_price_daily}}, new_history AS {{ingest_price_history}},
     new_rates AS {{ingest_fx_rates}}, new_loads AS {{ledger_after_landing}}
SELECT * FROM (
    WITH coin_market_chart_raw AS (FROM new_history), fx_rates_raw AS (FROM new_rates), load_ledger AS (FROM new_loads),
    fct_coin_price_daily AS {{updated_price_fact}}
    SELECT * FROM {{mart_portfolio_summary@2024-03-04 given fct_coin_price_daily}}
)
