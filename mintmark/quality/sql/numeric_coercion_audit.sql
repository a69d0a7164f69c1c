-- The forms in which each numeric field arrives in the usable market responses.
WITH fields AS (
    SELECT column_name AS field_name FROM (DESCRIBE coins_markets_raw) WHERE column_type ^@ 'DECIMAL'
), cells AS (
    SELECT field_name, item, item ->> field_name AS sent, {{number(sent)}} AS number
    FROM fields LEFT JOIN {{usable_market_objects}} ON item IS NOT NULL
)
SELECT field_name, count(item) - count(sent) AS missing_values, count(sent) - count(number) AS rejected_values,
       count(*) FILTER (number = trunc(number)) AS whole_values,
       count(*) FILTER (number != trunc(number)) AS fractional_values
FROM cells
GROUP BY field_name
