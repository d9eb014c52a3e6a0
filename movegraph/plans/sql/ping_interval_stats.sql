-- Intervals between consecutive distinct ping times per driver.
WITH t AS (SELECT DISTINCT driver_id, ts FROM pings WHERE driver_id IS NOT NULL AND ts IS NOT NULL),
i AS (SELECT driver_id, (epoch_us(ts) - epoch_us(lag(ts) OVER (PARTITION BY driver_id ORDER BY ts))) / 1e6 AS s FROM t)
SELECT driver_id, count(*) AS intervals, avg(s) AS mean_s, max(s) AS max_s,
       count(*) FILTER (WHERE s BETWEEN 4 AND 6) AS on_time, count(*) FILTER (WHERE s > 60) AS gaps
FROM i
WHERE s IS NOT NULL
GROUP BY driver_id
