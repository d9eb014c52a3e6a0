-- The first failing check of every ping, null when usable.
SELECT seq, driver_id,
       CASE WHEN driver_id IS NULL OR trim(driver_id) = '' THEN 'null_driver'
            WHEN ts IS NULL THEN 'null_time'
            WHEN lat IS NULL OR lon IS NULL THEN 'null_position'
            WHEN isnan(lat) OR isnan(lon) OR isinf(lat) OR isinf(lon) THEN 'not_a_number'
            WHEN abs(lat) > 90 OR abs(lon) > 180 THEN 'out_of_range'
       END AS reason
FROM pings
