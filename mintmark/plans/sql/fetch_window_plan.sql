-- How many days the next fetch asks for, and should ask for, for each tracked coin and currency.
WITH known AS (
    SELECT 'coins' AS kind, coin_id AS entry, max(price_date) AS last_date FROM {{stg_coin_prices_daily}} GROUP BY ALL
    UNION ALL SELECT 'currencies', quote_currency, max(rate_date) FROM {{stg_fx_rates}} GROUP BY ALL
), windows AS (
    SELECT 'coins' AS kind, if(count(*) = 0, 365, 2) AS window_days FROM coin_market_chart_raw
    UNION ALL SELECT 'currencies', if(count(*) = 0, 365, 7) FROM fx_rates_raw
)
SELECT kind, entry, window_days, last_date,
       if(last_date IS NULL, 365, least(greatest({{as_of}} - last_date, window_days), 365))::INT AS catch_up_days
FROM {{tracked_entries}} JOIN windows USING (kind) LEFT JOIN known USING (kind, entry)
