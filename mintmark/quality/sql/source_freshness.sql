-- The age of the newest market snapshot, landed and trusted, so that a failed run cannot hide stale data.
SELECT *, (epoch_us(TIMESTAMPTZ '2024-03-02 06:00:00Z') - epoch_us(max_loaded_at)) / 3600e6 AS age_hours,
       if(age_hours <= 26, 'pass', 'warn') AS status
FROM (SELECT 'coins_markets_raw' AS relation, max(_ingested_at) AS max_loaded_at FROM coins_markets_raw
      UNION ALL SELECT 'br_coins_markets', max(_ingested_at) FROM {{br_coins_markets}})
