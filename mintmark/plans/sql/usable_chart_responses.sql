-- The history responses that can be landed, with their parsed body.
SELECT * FROM (SELECT *, {{exact_json(body)}} AS document FROM chart_responses)
WHERE http_status = 200 AND load_id NOT IN (SELECT load_id FROM {{br_completed_loads}})
  AND json_type(document) = 'OBJECT'
