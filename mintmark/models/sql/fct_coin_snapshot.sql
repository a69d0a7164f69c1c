-- The snapshot fact, built in full.
SELECT md5(coin_id) AS coin_key, strftime(snapshot_date, '%Y%m%d')::INT AS date_key, coin_id,
       COLUMNS('^(snapshot_|price_|market_cap_(usd|change)|fully_|total_volume|high_|low_)'),
       market_cap_rank, circulating_supply, total_supply, COLUMNS('^at[hl]_(usd|change)')
FROM {{stg_coin_snapshots}}
