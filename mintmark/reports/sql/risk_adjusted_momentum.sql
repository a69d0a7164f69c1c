-- Each coin's 30-day return per unit of volatility, and its tier.
SELECT coin_id, symbol, coin_name, {{shown(gain, 2)}} AS return_30d_pct, {{shown(risk, 2)}} AS volatility_30d_pct,
       {{shown(gain / risk, 2)}} AS return_to_risk_ratio_30d,
       CASE WHEN risk = 0 OR gain IS NULL OR gain < 0 THEN 'Underperformer'
            WHEN gain < risk * 0.5 THEN 'Neutral'
            WHEN gain < risk * 2 THEN 'Moderate Outperformer'
            ELSE 'Strong Outperformer' END AS risk_adjusted_tier
FROM (SELECT *, return_30d_pct AS gain, volatility_30d_pct::DECIMAL(24,6) AS risk FROM {{mart_coin_performance}})
WHERE currency_code = 'USD' AND risk IS NOT NULL
ORDER BY return_to_risk_ratio_30d DESC
