-- Each coin's 24-hour spread and turnover in the newest snapshot.
WITH newest AS (SELECT * FROM {{fct_coin_snapshot}} QUALIFY snapshot_ts = max(snapshot_ts) OVER ())
SELECT coin_id, symbol, name AS coin_name, market_cap_rank, {{shown(price_usd, 4)}} AS current_price_usd,
       {{shown(COLUMNS('^((?:high|low)_24h_usd)$'), 4)}} AS '\1',
       {{shown(100 * (newest.high_24h_usd - newest.low_24h_usd) / newest.low_24h_usd, 2)}} AS spread_24h_pct,
       {{shown(total_volume_usd * 0.000001, 2)}} AS volume_24h_millions_usd,
       {{shown(market_cap_usd * 0.000000001, 2)}} AS market_cap_billions_usd,
       {{shown(100 * total_volume_usd / market_cap_usd, 2)}} AS turnover_ratio_pct,
       snapshot_ts AS snapshot_timestamp_utc
FROM newest JOIN {{dim_coin}} USING (coin_id)
ORDER BY coalesce(market_cap_rank, 999), market_cap_usd DESC
