-- The newest fetched row per coin and instant.
WITH points AS (
    SELECT response_id, load_id, run_ts, coin_id, series,
           unnest(json_transform(document -> series, '["JSON"]')) AS point,
           generate_subscripts(json_transform(document -> series, '["JSON"]'), 1) AS place
    FROM (SELECT *, unnest(['prices', 'market_caps', 'total_volumes']) AS series FROM {{usable_chart_responses}})
), aligned AS (
    SELECT response_id, coin_id, TRY_CAST(point ->> 0 AS BIGINT) AS price_ts_ms,
           arg_max_null(point ->> 1, place) FILTER (series = 'prices') AS price,
           arg_max_null(point ->> 1, place) FILTER (series = 'market_caps') AS cap,
           arg_max_null(point ->> 1, place) FILTER (series = 'total_volumes') AS volume, run_ts, load_id
    FROM points
    WHERE json_type(point -> 0) IN ('BIGINT', 'UBIGINT')
    GROUP BY ALL
)
SELECT DISTINCT ON (coin_id, price_ts_ms) coin_id, price_ts_ms, epoch_ms(price_ts_ms)::DATE AS price_date,
       {{number(price)}} AS price_usd, {{number(cap)}} AS market_cap_usd, {{number(volume)}} AS total_volume_usd,
       run_ts AS _ingested_at, load_id AS _load_id
FROM aligned
ORDER BY run_ts DESC, response_id DESC
