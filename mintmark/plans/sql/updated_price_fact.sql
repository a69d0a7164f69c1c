-- The daily price fact after one incremental build on 2024-03-04, given the table stored_fact as it was before.
WITH rebuilt_days AS (
    SELECT * FROM {{fct_coin_price_daily@2024-03-04}}
    WHERE (price_date < (SELECT max(price_date) - 7 FROM stored_fact)) IS NOT TRUE
)
SELECT * FROM stored_fact ANTI JOIN rebuilt_days USING (coin_id, price_date)
UNION ALL SELECT * FROM rebuilt_days
