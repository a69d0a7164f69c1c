-- One cleaned and typed market snapshot per coin and stamp.
WITH versions AS (
    SELECT _load_id,
           lower(trim(id, ' ')) AS coin_id, upper(trim(symbol, ' ')) AS symbol, trim(name, ' ') AS name,
           _ingested_at AS snapshot_ts, make_timestamp(epoch_us(_ingested_at))::DATE AS snapshot_date,
           current_price AS price_usd,
           COLUMNS('^(market_cap|fully_diluted_valuation|total_volume|(?:high|low|price_change)_24h)$') AS '\1_usd',
           price_change_percentage_24h, COLUMNS('^(price_change_percentage_\d+d)_in_currency$') AS '\1',
           market_cap_change_24h AS market_cap_change_24h_usd, market_cap_change_percentage_24h, COLUMNS('_supply$'),
           ath AS ath_usd, ath_change_percentage, atl AS atl_usd, atl_change_percentage, market_cap_rank,
           TRY_CAST(COLUMNS('^(at[hl]_date)$') AS TIMESTAMPTZ) AS '\1',
           TRY_CAST(last_updated AS TIMESTAMPTZ) AS source_last_updated
    FROM {{br_coins_markets}}
    WHERE id IS NOT NULL AND current_price IS NOT NULL
)
SELECT * EXCLUDE (_load_id)
FROM (SELECT DISTINCT ON (coin_id, snapshot_ts) * FROM versions ORDER BY ALL DESC)
