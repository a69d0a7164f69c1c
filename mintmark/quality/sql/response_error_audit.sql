-- The failed fetches of all feeds, with their error codes and what to do about each.
WITH responses AS (
    SELECT 'market_responses' AS source_table, * FROM market_responses
    UNION ALL BY NAME SELECT 'chart_responses' AS source_table, * FROM chart_responses
    UNION ALL BY NAME SELECT 'fx_responses' AS source_table, * FROM fx_responses
), failed AS (
    SELECT source_table, response_id, load_id, http_status,
           (SELECT coalesce(list_sort(list_distinct(list(TRY_CAST(value::TEXT AS BIGINT)))), [])
            FROM json_tree(if(json_valid(body), body, NULL))
            WHERE key = 'error_code' AND type IN ('BIGINT', 'UBIGINT')) AS error_codes
    FROM responses
    WHERE http_status != 200
)
SELECT *,
       CASE WHEN 10012 IN error_codes THEN 'narrow_window' WHEN http_status = 429 THEN 'retry' ELSE 'fail' END AS action
FROM failed
