-- The ledger once the loads of all usable responses are committed.
WITH committed AS (
    SELECT load_id FROM {{usable_market_objects}}
    UNION SELECT load_id FROM {{usable_chart_responses}}
    UNION SELECT load_id FROM {{usable_rate_objects}}
)
SELECT * FROM load_ledger ANTI JOIN committed USING (load_id)
UNION ALL BY NAME
SELECT load_id, 0 AS status FROM committed
