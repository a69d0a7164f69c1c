-- The daily price fact, built in full.
WITH prices AS {{stg_coin_prices_daily}}
SELECT md5(p.coin_id) AS coin_key, strftime(p.price_date, '%Y%m%d')::INT AS date_key,
       p.* EXCLUDE (price_ts_ms, ingested_at), earlier.price_usd AS prev_price_usd,
       p.price_usd - earlier.price_usd AS price_change_usd, {{pct(p.price_usd, earlier.price_usd)}} AS daily_return_pct
FROM prices p ASOF LEFT JOIN prices earlier ON p.coin_id = earlier.coin_id AND p.price_date > earlier.price_date
