-- The landed market snapshots of completed loads.
SELECT * FROM coins_markets_raw WHERE _load_id IN (SELECT load_id FROM {{br_completed_loads}})
