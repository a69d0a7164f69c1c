-- The price history landed from a stream of responses, one row per coin and instant.
WITH no_loads AS (FROM load_ledger WHERE false)
SELECT * FROM (WITH load_ledger AS (FROM no_loads) SELECT * FROM {{fetched_price_rows}})
