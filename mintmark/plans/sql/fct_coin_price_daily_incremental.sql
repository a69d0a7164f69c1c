-- The daily price fact as successive incremental builds leave it.
WITH whole_ledger AS (SELECT * FROM load_ledger), first_build AS (
    WITH load_ledger AS (SELECT * FROM whole_ledger WHERE inserted_at <= TIMESTAMPTZ '2024-02-10 12:00:00Z')
    SELECT * FROM {{fct_coin_price_daily@2024-02-10}}
), second_batch AS (
    WITH load_ledger AS (SELECT * FROM whole_ledger WHERE inserted_at <= TIMESTAMPTZ '2024-02-20 12:00:00Z')
    SELECT * FROM {{fct_coin_price_daily@2024-02-20}}
    WHERE (price_date < (SELECT max(price_date) - 7 FROM first_build)) IS NOT TRUE
), second_build AS (
    SELECT * FROM first_build ANTI JOIN second_batch USING (coin_id, price_date) UNION ALL SELECT * FROM second_batch
), third_batch AS (
    WITH load_ledger AS (SELECT * FROM whole_ledger WHERE inserted_at <= TIMESTAMPTZ '2024-03-01 12:00:00Z')
    SELECT * FROM {{fct_coin_price_daily@2024-03-01}}
    WHERE (price_date < (SELECT max(price_date) - 7 FROM second_build)) IS NOT TRUE
)
SELECT * FROM second_build ANTI JOIN third_batch USING (coin_id, price_date) UNION ALL SELECT * FROM third_batch
