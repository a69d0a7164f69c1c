-- Monthly price bars and returns of every coin.
WITH bars AS (
    SELECT coin_id, year, month, count(*) AS priced_days, arg_min(price_usd, price_date) AS open_usd,
           max(price_usd) AS high_usd, min(price_usd) AS low_usd, arg_max(price_usd, price_date) AS close_usd,
           sum(total_volume_usd) AS volume_usd, sum(total_volume_usd) FILTER (is_weekend) AS weekend_volume_usd
    FROM {{fct_coin_price_daily}} JOIN {{dim_date}} USING (date_key)
    GROUP BY ALL
)
SELECT b.coin_id, symbol, b.* EXCLUDE (coin_id), {{pct(b.close_usd, earlier.close_usd)}} AS monthly_return_pct
FROM bars b
LEFT JOIN bars earlier ON earlier.coin_id = b.coin_id AND earlier.year * 12 + earlier.month = b.year * 12 + b.month - 1
LEFT JOIN {{dim_coin}} coins ON coins.coin_id = b.coin_id
