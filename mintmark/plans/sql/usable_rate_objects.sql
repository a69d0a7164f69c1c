-- The objects of the rate responses that can be landed, with their place in the array.
WITH parsed AS (
    SELECT *, {{exact_json(body)}} AS document, list_append(document -> '$[*]', NULL) AS items FROM fx_responses
    WHERE http_status = 200 AND load_id NOT IN (SELECT load_id FROM {{br_completed_loads}})
)
SELECT response_id, load_id, run_ts, generate_subscripts(items, 1) AS place,
       unnest(items) AS item -- a null item marks each response
FROM parsed
WHERE json_type(document) = 'ARRAY' AND list_has_all(['OBJECT'], json_type(document, '$[*]'))
