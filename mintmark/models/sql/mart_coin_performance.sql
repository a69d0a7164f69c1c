-- Each coin's latest price, trailing returns, volatility and rank in every currency.
WITH series AS (
    SELECT coin_key, coin_id, max(price_date) AS as_of_date,
           list(COLUMNS('^(price_usd|market_cap_usd|total_volume_usd|daily_return_pct)$')
           ORDER BY price_date DESC) AS '\1'
    FROM {{fct_coin_price_daily}}
    GROUP BY coin_key, coin_id
), ranks AS (
    SELECT DISTINCT ON (coin_id) coin_id, market_cap_rank FROM {{fct_coin_snapshot}} ORDER BY snapshot_ts DESC
)
SELECT s.coin_key, currency_key, coin_id, symbol, name AS coin_name, is_active, as_of_date, currency_code,
       currency_name,
       price_usd[1] AS latest_price_usd, {{local(price_usd[1], rate_to_usd)}} AS latest_price_local,
       s.market_cap_usd[1] AS market_cap_usd, market_cap_rank,
       {{local(s.market_cap_usd[1], rate_to_usd)}} AS market_cap_local, total_volume_usd[1] AS total_volume_usd,
       daily_return_pct[1] AS return_1d_pct, {{pct(price_usd[1], price_usd[8])}} AS return_7d_pct,
       {{pct(price_usd[1], price_usd[31])}} AS return_30d_pct, {{pct(price_usd[1], price_usd[91])}} AS return_90d_pct,
       TRY_CAST(list_stddev_samp(daily_return_pct[:30]) AS DECIMAL(18,6)) AS volatility_30d_pct,
       len(price_usd) AS days_of_history, rate_to_usd
FROM series s
JOIN {{fct_fx_rate_daily}} ON rate_date = (SELECT max(as_of_date) FROM series)
LEFT JOIN {{dim_currency}} USING (currency_key)
LEFT JOIN {{dim_coin}} USING (coin_id)
LEFT JOIN ranks USING (coin_id)
