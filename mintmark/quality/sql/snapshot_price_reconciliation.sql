-- The coins and days on which the snapshot feed and the daily price history disagree.
WITH closing AS (
    SELECT coin_id, snapshot_date AS price_date, arg_max(price_usd, snapshot_ts) AS snapshot_price_usd
    FROM {{stg_coin_snapshots}} GROUP BY ALL
), daily AS (SELECT coin_id, price_date, price_usd AS daily_price_usd FROM {{stg_coin_prices_daily}})
SELECT *, CASE WHEN snapshot_price_usd IS NULL THEN 'no_snapshot' WHEN daily_price_usd IS NULL THEN 'no_daily_price'
               WHEN abs(snapshot_price_usd - daily_price_usd) * 20 > daily_price_usd THEN 'mismatch' END AS finding
FROM closing FULL JOIN daily USING (coin_id, price_date)
WHERE finding IS NOT NULL AND price_date IN (SELECT price_date FROM closing INTERSECT SELECT price_date FROM daily)
