-- The daily price fact, kept from a stream of points, restatements and backfills.
SELECT * FROM {{fct_coin_price_daily}}
