-- Weekday (Sunday = 1) and unpadded hour of each ping time, in UTC.
SELECT seq, CAST(dayofweek(ts AT TIME ZONE 'UTC') + 1 AS VARCHAR) || '_' || CAST(hour(ts AT TIME ZONE 'UTC') AS VARCHAR) AS dayOfWeek_Hour
FROM pings
