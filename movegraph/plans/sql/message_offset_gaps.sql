-- Runs of offsets missing between present offsets of each partition.
WITH o AS (SELECT DISTINCT "partition", "offset" FROM ping_messages),
l AS (SELECT "partition", "offset", lag("offset") OVER (PARTITION BY "partition" ORDER BY "offset") AS prev FROM o)
SELECT "partition", prev + 1 AS first_missing, "offset" - 1 AS last_missing, "offset" - prev - 1 AS missing
FROM l
WHERE "offset" - prev > 1
