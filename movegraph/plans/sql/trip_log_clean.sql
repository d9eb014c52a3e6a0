-- One row per trip: normalised status, valid observed seconds and usability.
WITH t AS (SELECT DISTINCT ON (trip_id) * FROM trips),
c AS (SELECT *, lower(trim(status)) AS st,
             CASE WHEN lower(trim(status)) = 'completed' AND ended_at IS NOT NULL AND ended_at >= started_at
                  THEN CAST(floor((epoch_us(ended_at) - epoch_us(started_at)) / 1e6) AS BIGINT) END AS secs
      FROM t)
SELECT trip_id, driver_id, st AS status, secs AS seconds,
       (secs IS NOT NULL AND pickup_lat IS NOT NULL AND pickup_lon IS NOT NULL
        AND dropoff_lat IS NOT NULL AND dropoff_lon IS NOT NULL) AS usable
FROM c
