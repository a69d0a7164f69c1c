-- The days that purchases, prices, snapshots and rates span, and how far each is behind.
WITH dates(relation, day) AS (
    SELECT 'portfolio_holdings', acquired_date FROM portfolio_holdings WHERE acquired_date IS NOT NULL
    UNION SELECT 'fct_coin_price_daily', price_date FROM {{fct_coin_price_daily}}
    UNION SELECT 'fct_coin_snapshot', snapshot_date FROM {{fct_coin_snapshot}}
    UNION SELECT 'fct_fx_rate_daily', rate_date FROM {{fct_fx_rate_daily}}
)
SELECT relation, min(day) AS first_date, max(day) AS last_date, count(*) AS days_present,
       last_date - first_date + 1 - days_present AS days_absent, ({{as_of}} - last_date)::INT AS days_behind
FROM dates
GROUP BY relation
