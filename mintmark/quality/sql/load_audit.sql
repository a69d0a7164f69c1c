-- The ledger reconciled with the landed tables, to find orphaned rows, empty loads and late commits.
WITH landed AS (
    SELECT 's' AS kind, _load_id AS load_id, _ingested_at FROM coins_markets_raw
    UNION ALL SELECT 'p', _load_id, _ingested_at FROM coin_market_chart_raw
    UNION ALL SELECT 'r', _load_id, _ingested_at FROM fx_rates_raw
)
SELECT load_id, CASE WHEN status = 0 THEN 'completed' WHEN status != 0 THEN 'failed' ELSE 'unlisted' END AS state,
       count(*) FILTER (kind = 's') AS snapshot_rows, count(*) FILTER (kind = 'p') AS price_rows,
       count(*) FILTER (kind = 'r') AS rate_rows, max(_ingested_at) AS last_ingested_at, inserted_at AS ended_at
FROM load_ledger FULL JOIN landed USING (load_id)
GROUP BY ALL
