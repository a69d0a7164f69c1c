-- Each coin's trailing returns by calendar days, which gaps in its history do not stretch.
WITH prices AS {{stg_coin_prices_daily}}, latest AS (
    SELECT coin_id, unnest([7, 30, 90]) AS horizon_days, max(price_date) AS as_of_date,
           arg_max(price_usd, price_date) AS price_usd
    FROM prices GROUP BY coin_id
)
SELECT latest.*, base.price_date AS base_date, base.price_usd AS base_price_usd,
       {{pct(latest.price_usd, base.price_usd)}} AS return_pct
FROM latest ASOF LEFT JOIN prices base ON latest.coin_id = base.coin_id AND as_of_date - horizon_days >= base.price_date
