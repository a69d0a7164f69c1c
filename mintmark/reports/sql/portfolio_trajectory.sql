-- The portfolio's USD value over time with moving averages, running peak and drawdown.
WITH traced AS (
    SELECT *, list(total_value_usd) OVER (ORDER BY price_date) AS so_far
    FROM {{mart_portfolio_summary}}
    WHERE currency_code = 'USD'
)
SELECT price_date, {{shown(total_value_usd, 2)}} AS portfolio_value_usd,
       {{shown(COLUMNS('^total_(cost_basis_usd|unrealized_pnl_(?:usd|pct))$'), 2)}} AS '\1',
       {{shown(day_over_day_change_pct, 2)}} AS dod_return_pct,
       {{shown(list_avg(list_reverse(so_far)[:7]), 2)}} AS ma_7d_usd,
       {{shown(list_avg(list_reverse(so_far)[:30]), 2)}} AS ma_30d_usd,
       {{shown(list_max(so_far), 2)}} AS all_time_high_usd,
       {{shown(100 * (total_value_usd / list_max(so_far) - 1), 2)}} AS drawdown_pct
FROM traced
ORDER BY price_date DESC
