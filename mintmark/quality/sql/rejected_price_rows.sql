-- Per coin, what became of each landed price row.
SELECT lower(trim(coin_id, ' ')) AS coin_id, count(*) AS landed_rows, count(*) FILTER (NOT trusted) AS untrusted_rows,
       count(*) FILTER (trusted AND price_usd IS NULL) AS null_price_rows,
       count(*) FILTER (trusted AND price_usd <= 0) AS non_positive_rows,
       count(*) FILTER (trusted AND price_usd > 0 AND NOT competes) AS open_day_rows,
       count(*) FILTER (competes) - count(DISTINCT price_date) FILTER (competes) AS superseded_rows,
       count(DISTINCT price_date) FILTER (competes) AS kept_rows
FROM (SELECT *, load_id IS NOT NULL AS trusted, trusted AND price_usd > 0 AND price_date < {{as_of}} AS competes
      FROM coin_market_chart_raw LEFT JOIN {{br_completed_loads}} ON _load_id = load_id)
GROUP BY 1
