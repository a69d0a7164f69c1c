-- The stored holdings after they are replaced by the valid lines of the new portfolio file.
WITH records AS (
    SELECT [nullif(trim(trim(trim(field, ' '), '"'), ' '), '')
            FOR field IN regexp_extract_all(line_text || ',', '( *"[^"]*" *|[^,]*),', 1)] AS f
    FROM holdings_csv_lines
), typed AS (
    SELECT TRY_CAST(regexp_extract(f[1], '^[+-]?\d+$') AS BIGINT) AS holding_id, f[2] AS coin_id,
           {{number(f[3])}} AS quantity, {{real_day(f[4])}} AS acquired_date, {{number(f[5])}} AS cost_basis_usd
    FROM records
    WHERE len(f) = 5 AND (f[4] IS NULL OR acquired_date IS NOT NULL)
)
SELECT * FROM typed
WHERE COLUMNS(* EXCLUDE (acquired_date)) IS NOT NULL
QUALIFY count(*) OVER (PARTITION BY holding_id) = 1
