-- The relations of a built warehouse with their row counts.
SELECT DISTINCT
       CASE WHEN relation ^@ 'br_' THEN 'bronze' WHEN relation ^@ 'stg_' THEN 'silver' ELSE 'gold' END AS layer,
       relation, if(layer = 'gold' OR relation = 'stg_fx_rates_filled', 'TABLE', 'VIEW') AS kind, row_count
FROM {{check_not_null}}
