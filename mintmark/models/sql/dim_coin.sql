-- The coin dimension.
WITH seen AS {{stg_coin_snapshots}}, priced AS {{stg_coin_prices_daily}}
SELECT md5(coin_id) AS coin_key, coin_id, symbol, name, max_supply,
       (SELECT min(snapshot_date) FROM seen WHERE coin_id = c.coin_id) AS first_seen_date,
       snapshot_date AS last_seen_date,
       (SELECT count(*) FROM seen WHERE coin_id = c.coin_id) AS snapshot_count,
       (SELECT min(price_date) FROM priced WHERE coin_id = c.coin_id) AS first_price_date,
       (SELECT max(price_date) FROM priced WHERE coin_id = c.coin_id) AS last_price_date,
       (SELECT count(*) FROM priced WHERE coin_id = c.coin_id) AS days_of_history,
       snapshot_ts = (SELECT max(snapshot_ts) FROM seen) AS is_active
FROM (SELECT DISTINCT ON (coin_id) * FROM seen ORDER BY snapshot_ts DESC) c
