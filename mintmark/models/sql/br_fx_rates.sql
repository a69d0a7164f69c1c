-- The landed exchange rates of completed loads.
SELECT * FROM fx_rates_raw WHERE _load_id IN (SELECT load_id FROM {{br_completed_loads}})
