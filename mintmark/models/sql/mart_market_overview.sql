-- The whole market's totals, typical return, breadth and top movers per day and currency.
WITH days AS (
    SELECT date_key, count(*) AS coins, sum(market_cap_usd) AS cap, sum(total_volume_usd) AS volume,
           list(daily_return_pct ORDER BY daily_return_pct) AS r, count(daily_return_pct) AS n,
           first(coin_id ORDER BY daily_return_pct DESC, coin_id) AS best,
           first(coin_id ORDER BY daily_return_pct, coin_id) AS worst
    FROM {{fct_coin_price_daily}}
    GROUP BY date_key
)
SELECT date_key, rate_date AS price_date, currency_key, currency_code, currency_name, coins AS tracked_coins,
       cap AS total_market_cap_usd, {{local(cap, rate_to_usd)}} AS total_market_cap_local,
       volume AS total_volume_usd, {{local(volume, rate_to_usd)}} AS total_volume_local,
       list_avg(r) AS avg_daily_return_pct, list_avg([r[(n + 1) // 2], r[n // 2 + 1]]) AS median_daily_return_pct,
       len([x FOR x IN r IF x > 0]) AS advancing_coins, len([x FOR x IN r IF x < 0]) AS declining_coins,
       if(n > 0, best, NULL) AS top_gainer_coin_id, r[n] AS top_gainer_return_pct,
       if(n > 0, worst, NULL) AS top_loser_coin_id, r[1] AS top_loser_return_pct, rate_to_usd,
       is_filled AS is_filled_rate
FROM days JOIN {{fct_fx_rate_daily}} USING (date_key) LEFT JOIN {{dim_currency}} USING (currency_key)
