-- Groups of coins that chains of near-identical returns connect, which reveal hidden concentration.
WITH RECURSIVE pairs AS {{similar_coin_pairs}}, links AS (
    SELECT coin_a, coin_b FROM pairs UNION ALL SELECT coin_b, coin_a FROM pairs
), reached(coin_id, other) AS (
    SELECT coin_id, coin_id FROM {{recent_return_series}}
    UNION
    SELECT coin_id, coin_b FROM reached JOIN links ON other = coin_a
)
SELECT coin_id, min(other) AS cluster_id, count(*) AS cluster_size FROM reached GROUP BY coin_id
