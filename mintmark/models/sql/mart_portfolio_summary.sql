-- The portfolio's totals and daily change per day and currency.
WITH totals AS (
    SELECT date_key, price_date, COLUMNS('^currency_'), count(DISTINCT holding_id) AS holdings_count,
           sum(COLUMNS('^position_(value_.*)')) AS 'total_\1',
           sum(COLUMNS('^(cost_basis_.*|unrealized_pnl_usd)')) AS 'total_\1',
           max(is_filled_rate) AS has_filled_rate
    FROM {{mart_portfolio_value_daily}}
    GROUP BY ALL
)
SELECT t.* EXCLUDE (has_filled_rate), t.total_value_local - t.total_cost_basis_local AS total_unrealized_pnl_local,
       {{pct(t.total_value_usd, t.total_cost_basis_usd)}} AS total_unrealized_pnl_pct,
       earlier.total_value_local AS prev_total_value_local,
       {{pct(t.total_value_local, earlier.total_value_local)}} AS day_over_day_change_pct, t.has_filled_rate
FROM totals t ASOF LEFT JOIN totals earlier
  ON t.currency_code = earlier.currency_code AND t.price_date > earlier.price_date
