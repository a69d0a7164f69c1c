-- Per load, its rows after a restarted landing, and those trusted at the stop and at the end.
WITH usable AS {{usable_market_objects}}, stored AS (
    SELECT _load_id AS load_id FROM coins_markets_raw UNION ALL SELECT load_id FROM usable WHERE item IS NOT NULL
), at_end AS (
    SELECT load_id FROM {{br_completed_loads}} UNION SELECT load_id FROM usable
), at_stop AS (
    SELECT load_id FROM at_end EXCEPT SELECT load_id FROM usable WHERE run_ts = (SELECT max(run_ts) FROM usable)
)
SELECT load_id, count(*) AS stored_rows, count(*) FILTER (load_id IN (FROM at_stop)) AS trusted_at_stop,
       count(*) FILTER (load_id IN (FROM at_end)) AS trusted_at_end
FROM stored
GROUP BY load_id
