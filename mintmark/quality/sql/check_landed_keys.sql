-- How often each landed table repeats its natural key, and how often the repeats disagree.
WITH keys AS (
    SELECT 'coin_market_chart_raw' AS table_name, count(*) AS copies, count(DISTINCT [price_usd]) AS variants
    FROM coin_market_chart_raw GROUP BY coin_id, price_ts_ms
    UNION ALL
    SELECT 'coins_markets_raw', count(*), count(DISTINCT [current_price])
    FROM coins_markets_raw GROUP BY id, _ingested_at
    UNION ALL
    SELECT 'fx_rates_raw', count(*), count(DISTINCT [rate]) FROM fx_rates_raw GROUP BY rate_date, base, quote
    UNION ALL
    SELECT unnest(['coin_market_chart_raw', 'coins_markets_raw', 'fx_rates_raw']), 0, 0
)
SELECT table_name, sum(copies)::BIGINT AS row_count, count(*) FILTER (copies > 0) AS distinct_keys,
       count(*) FILTER (copies > 1) AS repeated_keys, count(*) FILTER (variants > 1) AS conflicting_keys,
       max(copies) AS max_rows_per_key
FROM keys
GROUP BY table_name
