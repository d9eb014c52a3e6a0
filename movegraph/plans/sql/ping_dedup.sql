-- The earliest-arrived ping of each set of copies.
SELECT min(seq) AS seq, driver_id, lat, lon, ts
FROM pings
GROUP BY driver_id, lat, lon, ts
