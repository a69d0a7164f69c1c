-- The holdings under their coins' normalised ids.
SELECT * REPLACE (lower(trim(coin_id, ' ')) AS coin_id) FROM portfolio_holdings
