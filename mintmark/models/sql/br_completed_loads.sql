-- The loads that finished, and whose rows can therefore be trusted.
SELECT load_id, schema_name, inserted_at AS load_completed_at FROM load_ledger WHERE status = 0
