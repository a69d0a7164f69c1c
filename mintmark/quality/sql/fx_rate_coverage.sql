-- How well each currency's rates cover the priced days.
WITH prices AS {{stg_coin_prices_daily}}, filled AS {{stg_fx_rates_filled}}, lot_days AS (
    SELECT price_date FROM {{portfolio_lots}} JOIN prices USING (coin_id) WHERE price_date >= acquired_date
), covered AS (
    SELECT f.quote_currency, list(f.rate_date) AS days, count(*) FILTER (f.is_filled) AS carried,
           max(f.rate_date - published.rate_date)::INT AS longest_carry_days
    FROM filled f ASOF JOIN (FROM filled WHERE NOT is_filled) published USING (quote_currency, rate_date)
    GROUP BY ALL
)
SELECT quote_currency, coalesce(len(days) - carried, 0) AS published_days, coalesce(carried, 0) AS filled_days,
       (SELECT count(DISTINCT price_date) FROM prices) - coalesce(len(days), 0) AS uncovered_days, longest_carry_days,
       (SELECT count(*) FROM lot_days WHERE list_contains(days, price_date) IS NOT TRUE) AS lost_lot_days
FROM (SELECT DISTINCT quote_currency FROM {{stg_fx_rates}} WHERE base_currency = 'USD')
LEFT JOIN covered USING (quote_currency)
