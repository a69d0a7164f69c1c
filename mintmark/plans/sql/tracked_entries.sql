-- The distinct tracked coins and currencies.
SELECT DISTINCT kind, if(kind = 'coins', lower(item), upper(item)) AS entry
FROM (SELECT kind, trim(unnest(string_split(entries, ',')), ' ') AS item FROM tracked_lists)
WHERE kind IN ('coins', 'currencies') AND item != ''
