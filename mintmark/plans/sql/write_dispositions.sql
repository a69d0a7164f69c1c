-- Per disposition and day, what the price history holds after a batch has landed.
WITH batch AS {{fetched_price_rows}}, copies AS (
    SELECT unnest(['append', 'skip']) AS disposition, * FROM coin_market_chart_raw
    UNION ALL SELECT unnest(['append', 'replace']), * FROM batch
    UNION ALL SELECT 'merge', * FROM {{ingest_price_history}}
)
SELECT disposition, price_date, count(*) AS row_count, count(DISTINCT (coin_id, price_ts_ms)) AS distinct_keys,
       max(_ingested_at) AS last_ingested_at
FROM copies
GROUP BY ALL
