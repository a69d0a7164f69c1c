-- Every snapshot of the tracked coins, priced in each tracked currency.
WITH entries AS {{tracked_entries}}, wanted AS (
    SELECT *, unnest((SELECT list(entry) FROM entries WHERE kind = 'currencies')) AS currency_code
    FROM {{stg_coin_snapshots}}
    WHERE coin_id IN (SELECT entry FROM entries WHERE kind = 'coins')
)
SELECT coin_id, snapshot_ts, currency_code, price_usd, rate_date, rate_to_usd,
       {{local(price_usd, rate_to_usd)}} AS price_local
FROM wanted ASOF LEFT JOIN (FROM {{stg_fx_rates}} WHERE base_currency = 'USD')
  ON currency_code = quote_currency AND snapshot_date >= rate_date
