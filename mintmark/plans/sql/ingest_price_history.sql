-- The landed price history after the waiting history responses are merged in.
WITH batch AS {{fetched_price_rows}}
SELECT * FROM coin_market_chart_raw ANTI JOIN batch USING (coin_id, price_ts_ms)
UNION ALL
SELECT * FROM batch
