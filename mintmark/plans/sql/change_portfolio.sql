-- The portfolio's holdings, value and profit per day and currency, before and after the new portfolio file is loaded.
WITH old AS {{mart_portfolio_summary}}, new AS (
    WITH portfolio_holdings AS {{load_holdings_seed}} SELECT * FROM {{mart_portfolio_summary}}
)
SELECT price_date, currency_code,
       coalesce(old.holdings_count, 0) AS holdings_before, coalesce(new.holdings_count, 0) AS holdings_after,
       old.total_value_local AS value_before, new.total_value_local AS value_after,
       old.total_unrealized_pnl_local AS pnl_before, new.total_unrealized_pnl_local AS pnl_after
FROM old FULL JOIN new USING (price_date, currency_code)
