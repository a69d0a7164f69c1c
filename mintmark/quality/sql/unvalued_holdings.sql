-- The lots that the valuation leaves out or cannot label, and why.
WITH priced AS (SELECT coin_id, max(price_date) AS last_price_date FROM {{stg_coin_prices_daily}} GROUP BY coin_id)
SELECT * FROM (
    SELECT holding_id, coin_id, acquired_date, last_price_date,
           CASE WHEN coin_id IS NULL OR quantity IS NULL OR acquired_date IS NULL THEN 'missing_field'
                WHEN last_price_date IS NULL THEN 'no_prices'
                WHEN acquired_date > last_price_date THEN 'acquired_after_last_price'
                WHEN last_price_date < (SELECT max(last_price_date) FROM priced) THEN 'stale_price'
                WHEN coin_id NOT IN (SELECT coin_id FROM {{dim_coin}}) THEN 'not_in_dimension' END AS reason
    FROM {{portfolio_lots}} LEFT JOIN priced USING (coin_id)
) WHERE reason IS NOT NULL
