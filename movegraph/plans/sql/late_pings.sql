-- Pings older than the newest ping of the same driver that arrived before them.
WITH p AS (
  SELECT seq, driver_id, ts,
         max(ts) OVER (PARTITION BY driver_id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS m
  FROM pings
  WHERE driver_id IS NOT NULL AND ts IS NOT NULL)
SELECT seq, driver_id, ts, m AS newest_before, (epoch_us(m) - epoch_us(ts)) / 1e6 AS behind_s
FROM p
WHERE ts < m
