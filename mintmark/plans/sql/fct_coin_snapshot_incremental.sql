-- The snapshot fact as successive incremental builds leave it.
WITH whole_ledger AS (SELECT * FROM load_ledger), first_build AS (
    WITH load_ledger AS (SELECT * FROM whole_ledger WHERE inserted_at <= TIMESTAMPTZ '2024-02-10 12:00:00Z')
    SELECT * FROM {{fct_coin_snapshot}} WHERE snapshot_ts > to_timestamp(0)
), second_build AS (
    WITH load_ledger AS (SELECT * FROM whole_ledger WHERE inserted_at <= TIMESTAMPTZ '2024-02-20 12:00:00Z')
    SELECT * FROM first_build UNION ALL SELECT * FROM {{fct_coin_snapshot}}
    WHERE snapshot_ts > (SELECT coalesce(max(snapshot_ts), to_timestamp(0)) FROM first_build)
), third_build AS (
    WITH load_ledger AS (SELECT * FROM whole_ledger WHERE inserted_at <= TIMESTAMPTZ '2024-03-01 12:00:00Z')
    SELECT * FROM second_build UNION ALL SELECT * FROM {{fct_coin_snapshot}}
    WHERE snapshot_ts > (SELECT coalesce(max(snapshot_ts), to_timestamp(0)) FROM second_build)
)
SELECT * FROM third_build
