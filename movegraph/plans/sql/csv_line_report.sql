-- Lines per uploaded file and outcome.
WITH l AS (SELECT DISTINCT ON (file, line) * FROM ping_lines),
t AS (SELECT file, line, nullif(trim(driverId), '') AS d, nullif(trim(lat), '') AS la,
             nullif(trim(long), '') AS lo, nullif(trim("time"), '') AS ti FROM l),
c AS (SELECT *, coalesce(d = 'driverId' AND la = 'lat' AND lo = 'long' AND ti = 'time', false) AS hdr,
        CASE WHEN regexp_full_match(la, '[+-]?\d+(\.\d*)?') THEN TRY_CAST(la AS DOUBLE) END AS latv,
        CASE WHEN regexp_full_match(lo, '[+-]?\d+(\.\d*)?') THEN TRY_CAST(lo AS DOUBLE) END AS lonv,
        CASE WHEN regexp_full_match(ti, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d{1,6})?')
             THEN TRY_CAST(replace(ti, 'T', ' ') AS TIMESTAMP) END AS tsv
      FROM t),
o AS (SELECT *, CASE WHEN hdr THEN 'header'
                     WHEN d IS NULL OR la IS NULL OR lo IS NULL OR ti IS NULL THEN 'empty_field'
                     WHEN latv IS NULL OR lonv IS NULL THEN 'bad_number'
                     WHEN tsv IS NULL THEN 'bad_time'
                     WHEN abs(latv) > 90 OR abs(lonv) > 180 THEN 'out_of_range'
                     ELSE 'ok' END AS outcome
      FROM c)
SELECT file, outcome, count(*) AS lines, min(line) AS first_line, max(line) AS last_line
FROM o
GROUP BY ALL
