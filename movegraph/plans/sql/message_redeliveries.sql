-- Records delivered more than once with identical key and value bytes.
WITH r AS (SELECT DISTINCT "partition", "offset", "timestamp", key, value FROM ping_messages WHERE value IS NOT NULL),
g AS (SELECT *, count(*) OVER w AS copies,
             row_number() OVER (PARTITION BY key, value ORDER BY "timestamp", "partition", "offset") AS rn,
             epoch_ms(max("timestamp") OVER w) - epoch_ms(min("timestamp") OVER w) AS span_ms
      FROM r
      WINDOW w AS (PARTITION BY key, value))
SELECT "partition", "offset", copies, span_ms
FROM g
WHERE rn = 1 AND copies >= 2
