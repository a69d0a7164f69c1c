-- The objects of the market responses that can be landed.
WITH parsed AS (
    SELECT *, {{exact_json(body)}} AS document FROM market_responses
    WHERE http_status = 200 AND load_id NOT IN (SELECT load_id FROM {{br_completed_loads}})
)
SELECT load_id, run_ts, unnest(list_append(document -> '$[*]', NULL)) AS item -- a null item marks each response
FROM parsed
WHERE json_type(document) = 'ARRAY' AND list_has_all(['OBJECT'], json_type(document, '$[*]'))
