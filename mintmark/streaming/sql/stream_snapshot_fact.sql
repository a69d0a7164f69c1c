-- The snapshot fact, kept from a stream of landed snapshots.
SELECT * FROM {{fct_coin_snapshot}}
