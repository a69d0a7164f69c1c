-- Each coin's worst fall from a peak, when it happened and when the price recovered.
WITH falls AS (
    SELECT *, max(price_usd) OVER (PARTITION BY coin_id ORDER BY price_date) AS peak,
           100 * ((price_usd - peak) / peak) AS fall
    FROM {{stg_coin_prices_daily}}
), worst AS (SELECT DISTINCT ON (coin_id) * FROM falls ORDER BY round(fall, 12), price_date)
SELECT coin_id, worst.fall AS max_drawdown_pct,
       min(f.price_date) FILTER (worst.fall < 0 AND f.price_usd = worst.peak) AS peak_date,
       min(worst.price_date) FILTER (worst.fall < 0) AS trough_date,
       min(f.price_date) FILTER (worst.fall < 0 AND f.price_date > worst.price_date AND f.price_usd >= worst.peak)
           AS recovery_date,
       arg_max(f.fall, f.price_date) AS current_drawdown_pct
FROM worst JOIN falls f USING (coin_id)
GROUP BY coin_id, worst.fall
