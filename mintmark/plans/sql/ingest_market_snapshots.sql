-- The landed snapshots after the waiting market responses are appended.
WITH fields AS (
    SELECT unnest(json_transform(item, '{
               "id": "TEXT", "symbol": "TEXT", "name": "TEXT", "ath_date": "TEXT", "atl_date": "TEXT",
               "last_updated": "TEXT", "current_price": "TEXT", "market_cap": "TEXT", "fully_diluted_valuation": "TEXT",
               "total_volume": "TEXT", "high_24h": "TEXT", "low_24h": "TEXT", "price_change_24h": "TEXT",
               "price_change_percentage_24h": "TEXT", "market_cap_change_24h": "TEXT",
               "market_cap_change_percentage_24h": "TEXT", "circulating_supply": "TEXT", "total_supply": "TEXT",
               "max_supply": "TEXT", "ath": "TEXT", "ath_change_percentage": "TEXT", "atl": "TEXT",
               "atl_change_percentage": "TEXT", "price_change_percentage_24h_in_currency": "TEXT",
               "price_change_percentage_7d_in_currency": "TEXT", "price_change_percentage_30d_in_currency": "TEXT"}')),
           TRY_CAST(regexp_extract(item -> 'market_cap_rank', '^-?\d+$') AS INT) AS market_cap_rank,
           run_ts AS _ingested_at, load_id AS _load_id
    FROM {{usable_market_objects}}
    WHERE item IS NOT NULL
)
SELECT * FROM coins_markets_raw
UNION ALL BY NAME
SELECT id, symbol, name, market_cap_rank, ath_date, atl_date, last_updated, _ingested_at, _load_id,
       {{number(COLUMNS('^(.*(?:price|cap|valuation|volume|24h|supply|ath|atl|percentage|currency))$'))}} AS '\1'
FROM fields
