-- Per fact and day, the rows that the incremental builds had missed.
WITH stale AS (
    SELECT 'fct_coin_price_daily' AS relation, date_key, coin_id, 0 AS stamp, t::TEXT AS content
    FROM {{fct_coin_price_daily_incremental}} t
    UNION ALL
    SELECT 'fct_coin_snapshot', date_key, coin_id, epoch_us(snapshot_ts), t::TEXT
    FROM {{fct_coin_snapshot_incremental}} t
), fresh AS (
    SELECT 'fct_coin_price_daily' AS relation, date_key, coin_id, 0 AS stamp, t::TEXT AS content
    FROM {{fct_coin_price_daily}} t
    UNION ALL
    SELECT 'fct_coin_snapshot', date_key, coin_id, epoch_us(snapshot_ts), t::TEXT FROM {{fct_coin_snapshot}} t
)
SELECT relation, date_key, count(stale.content) AS rows_before, count(fresh.content) AS rows_after,
       count(*) - rows_before AS rows_added, count(*) - rows_after AS rows_removed,
       count(*) FILTER (stale.content != fresh.content) AS rows_changed
FROM stale FULL JOIN fresh USING (relation, date_key, coin_id, stamp)
GROUP BY relation, date_key
