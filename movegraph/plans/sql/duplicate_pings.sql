-- Groups of two or more pings with equal driver, time and position.
SELECT driver_id, ts, lat, lon, count(*) AS copies, min(seq) AS first_seq, max(seq) AS last_seq
FROM pings
GROUP BY driver_id, ts, lat, lon
HAVING count(*) >= 2
