-- Per load, the streamed price rows that were released once its commit had arrived on the ledger stream.
SELECT load_id, load_completed_at, count(*) AS released_rows, min(price_date) AS first_price_date,
       max(price_date) AS last_price_date
FROM coin_market_chart_raw JOIN {{br_completed_loads}} ON _load_id = load_id
GROUP BY ALL
