-- The calendar dimension.
SELECT strftime(d, '%Y%m%d')::INT AS date_key, d::DATE AS full_date, year(d)::INT AS year, quarter(d)::INT AS quarter,
       month(d)::INT AS month, strftime(d, '%B') AS month_name, day(d)::INT AS day,
       strftime(d, '%w')::INT AS day_of_week,
       strftime(d, '%A') AS day_name, isodow(d) > 5 AS is_weekend, strftime(d, '%V')::INT AS iso_week,
       strftime(d, '%j')::INT AS day_of_year
FROM (SELECT unnest(generate_series(min(price_date), max(price_date) + INTERVAL 1 YEAR, INTERVAL 1 DAY)) AS d
      FROM {{stg_coin_prices_daily}})
