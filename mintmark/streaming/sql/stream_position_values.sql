-- The live USD value of each held coin, kept from a stream of snapshots.
SELECT coin_id, snapshot_ts, price_usd, count(*) AS lots, sum({{worth(quantity, price_usd)}}) AS value_usd
FROM (SELECT DISTINCT ON (coin_id) * FROM {{stg_coin_snapshots}} ORDER BY snapshot_ts DESC)
JOIN {{portfolio_lots}} USING (coin_id)
WHERE acquired_date <= snapshot_date
GROUP BY ALL
