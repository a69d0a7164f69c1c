-- Each coin's profit in each currency, split into the effects of its price and of the exchange rate.
WITH latest AS (
    SELECT coin_id, currency_code, acquired_date, position_value_usd::DOUBLE AS v, cost_basis_usd::DOUBLE AS c,
           rate_to_usd AS r1
    FROM {{mart_portfolio_value_daily}}
    QUALIFY price_date = max(price_date) OVER ()
)
SELECT coin_id, currency_code, count(*) AS lots, sum(c * r0) AS cost_local, sum(v * r1) AS value_local,
       sum((v - c) * r0) AS price_effect, sum(v * (r1 - r0)) AS fx_effect
FROM latest ASOF JOIN (SELECT *, rate_to_usd AS r0 FROM {{fct_fx_rate_daily}})
  ON currency_code = quote_currency AND acquired_date >= rate_date
WHERE v IS NOT NULL AND c IS NOT NULL
GROUP BY ALL
