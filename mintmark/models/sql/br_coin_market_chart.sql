-- The landed price history of completed loads.
SELECT * FROM coin_market_chart_raw WHERE _load_id IN (SELECT load_id FROM {{br_completed_loads}})
