-- Latest and earliest valid ping time and ping count per driver and bucket.
SELECT driver_id, CAST(dayofweek(ts AT TIME ZONE 'UTC') + 1 AS VARCHAR) || '_' || CAST(hour(ts AT TIME ZONE 'UTC') AS VARCHAR) AS dayOfWeek_Hour, max(ts) AS last_time, min(ts) AS first_time, count(*) AS pings
FROM pings
WHERE driver_id IS NOT NULL AND ts IS NOT NULL AND lat IS NOT NULL AND lon IS NOT NULL AND NOT isnan(lat) AND NOT isnan(lon) AND lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180
GROUP BY ALL
