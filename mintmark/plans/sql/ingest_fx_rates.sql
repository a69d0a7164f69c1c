-- The landed exchange rates after the waiting rate responses are merged in.
WITH sent AS (
    SELECT item ->> 'date' AS rate_date, item ->> 'base' AS base, item ->> 'quote' AS quote,
           {{number(item ->> 'rate')}} AS rate, run_ts AS _ingested_at, load_id AS _load_id, response_id, place
    FROM {{usable_rate_objects}}
), batch AS (
    SELECT DISTINCT ON (rate_date, base, quote) * EXCLUDE (response_id, place)
    FROM sent
    WHERE COLUMNS(*) IS NOT NULL
    ORDER BY _ingested_at DESC, response_id DESC, place DESC
)
SELECT * FROM fx_rates_raw ANTI JOIN batch USING (rate_date, base, quote)
UNION ALL
SELECT * FROM batch
