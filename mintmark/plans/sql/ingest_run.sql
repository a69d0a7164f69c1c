-- Each landed table's rows before a landing, after it, and trusted after it.
WITH ledger AS {{ledger_after_landing}}, completed AS (SELECT load_id FROM ledger WHERE status = 0)
SELECT 'coins_markets_raw' AS table_name, (SELECT count(*) FROM coins_markets_raw) AS rows_before,
       count(*) AS rows_after, count(load_id) AS trusted_rows_after
FROM {{ingest_market_snapshots}} LEFT JOIN completed ON _load_id = load_id
UNION ALL
SELECT 'coin_market_chart_raw', (SELECT count(*) FROM coin_market_chart_raw), count(*), count(load_id)
FROM {{ingest_price_history}} LEFT JOIN completed ON _load_id = load_id
UNION ALL
SELECT 'fx_rates_raw', (SELECT count(*) FROM fx_rates_raw), count(*), count(load_id)
FROM {{ingest_fx_rates}} LEFT JOIN completed ON _load_id = load_id
UNION ALL
SELECT 'load_ledger', (SELECT count(*) FROM load_ledger), count(*), count(*) FILTER (status = 0) FROM ledger
