-- Every version of each coin's symbol, name and supply limit, stored as a gold table.
WITH marked AS (
    SELECT *, (symbol, name, max_supply) IS DISTINCT FROM lag((symbol, name, max_supply)) OVER w AS is_new
    FROM {{stg_coin_snapshots}}
    WINDOW w AS (PARTITION BY coin_id ORDER BY snapshot_ts)
), numbered AS (
    SELECT *, (count_if(is_new) OVER (PARTITION BY coin_id ORDER BY snapshot_ts))::INT AS version FROM marked
)
SELECT coin_id, version, symbol, name, max_supply, min(snapshot_ts) AS valid_from,
       lead(min(snapshot_ts)) OVER (PARTITION BY coin_id ORDER BY version) AS valid_to,
       valid_to IS NULL AS is_current, count(*) AS snapshot_count
FROM numbered
GROUP BY coin_id, version, symbol, name, max_supply
