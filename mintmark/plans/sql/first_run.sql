-- The lot valuations of a warehouse set up from nothing but responses and the portfolio file.
WITH no_snapshots AS (FROM coins_markets_raw WHERE false), no_history AS (FROM coin_market_chart_raw WHERE false),
     no_rates AS (FROM fx_rates_raw WHERE false), no_loads AS (FROM load_ledger WHERE false)
SELECT * FROM (
    WITH coins_markets_raw AS (FROM no_snapshots), coin_market_chart_raw AS (FROM no_history),
         fx_rates_raw AS (FROM no_rates), load_ledger AS (FROM no_loads),
         new_snapshots AS {{ingest_market_snapshots}}, new_history AS {{ingest_price_history}},
         new_rates AS {{ingest_fx_rates}}, new_loads AS {{ledger_after_landing}}
    SELECT * FROM (
        WITH coins_markets_raw AS (FROM new_snapshots), coin_market_chart_raw AS (FROM new_history),
             fx_rates_raw AS (FROM new_rates), load_ledger AS (FROM new_loads),
             portfolio_holdings AS {{load_holdings_seed}}
        SELECT * FROM {{mart_portfolio_value_daily@2024-03-04}}
    )
)
