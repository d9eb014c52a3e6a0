-- Every distinct record with its key as text and its typed payload fields.
WITH r AS (SELECT DISTINCT "partition", "offset", "timestamp", key, value FROM ping_messages),
j AS (SELECT *, regexp_replace(decode(value), '[\x00-\x1f]', ' ', 'g') AS v FROM r),
jv AS (SELECT *, CASE WHEN json_valid(v) THEN v END AS vj FROM j),
f AS (SELECT * EXCLUDE (v), coalesce(json_type(vj) = 'OBJECT', false) AS is_obj, CASE WHEN json_type(vj) = 'OBJECT' THEN vj END AS v FROM jv),
k AS (SELECT *,
        CASE WHEN is_obj THEN json_type(v, '$.driverId') END AS td,
        CASE WHEN is_obj THEN json_type(v, '$.time') END AS tt,
        CASE WHEN is_obj THEN json_type(v, '$.lat') END AS tla,
        CASE WHEN is_obj THEN json_type(v, '$.long') END AS tlo
      FROM f),
d AS (SELECT *,
        CASE WHEN td = 'VARCHAR' THEN json_extract_string(v, '$.driverId')
             WHEN td IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE') THEN CAST(json_extract(v, '$.driverId') AS VARCHAR) END AS driver_id,
        CASE WHEN tt = 'VARCHAR' THEN json_extract_string(v, '$.time') END AS time_text,
        CASE WHEN tla IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE') THEN CAST(json_extract(v, '$.lat') AS DOUBLE) END AS lat,
        CASE WHEN tlo IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE') THEN CAST(json_extract(v, '$.long') AS DOUBLE) END AS lon
      FROM k),
e AS (SELECT *,
        CASE WHEN regexp_full_match(time_text, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d{1,6})?')
             THEN TRY_CAST(replace(time_text, 'T', ' ') AS TIMESTAMP) END AS ts
      FROM d),
o AS (SELECT *,
        CASE WHEN value IS NULL THEN 'null_value'
             WHEN NOT is_obj THEN 'bad_json'
             WHEN driver_id IS NULL OR time_text IS NULL OR lat IS NULL OR lon IS NULL THEN 'bad_field'
             WHEN ts IS NULL THEN 'bad_time'
             WHEN abs(lat) > 90 OR abs(lon) > 180 THEN 'out_of_range'
             ELSE 'ok' END AS outcome
      FROM e)
SELECT "partition", "offset", decode(key) AS _key, driver_id AS driverId, lat, lon AS long, ts AS time
FROM o
