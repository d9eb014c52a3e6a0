-- Implied speed between consecutive valid pings of a driver (by time, then
-- seq): WGS-84 (Vincenty) metres, seconds and metres per second.
WITH v0 AS (SELECT seq, driver_id, lat, lon, ts FROM pings
        WHERE driver_id IS NOT NULL AND ts IS NOT NULL AND lat IS NOT NULL AND lon IS NOT NULL
          AND NOT isnan(lat) AND NOT isnan(lon) AND lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180),
p AS (SELECT seq, lat, lon, ts,
        lag(seq) OVER w AS prev_seq, lag(lat) OVER w AS plat, lag(lon) OVER w AS plon, lag(ts) OVER w AS pts
      FROM v0 WINDOW w AS (PARTITION BY driver_id ORDER BY ts, seq)),
t AS (SELECT seq AS trip_id, plat AS lat1, plon AS lon1, lat AS lat2, lon AS lon2 FROM p WHERE prev_seq IS NOT NULL),
c AS (SELECT trip_id,
        (1 - 1 / 298.257223563) * tan(radians(lat1)) AS tu1, (1 - 1 / 298.257223563) * tan(radians(lat2)) AS tu2,
        atan2(sin(radians(lon2 - lon1)), cos(radians(lon2 - lon1))) AS l FROM t),
s0 AS (SELECT trip_id, l, tu1 / sqrt(1 + tu1 * tu1) AS su1, 1 / sqrt(1 + tu1 * tu1) AS cu1,
        tu2 / sqrt(1 + tu2 * tu2) AS su2, 1 / sqrt(1 + tu2 * tu2) AS cu2, l AS lam FROM c),
i1a AS (SELECT *, sqrt(pow(cu2 * sin(lam), 2) + pow(cu1 * su2 - su1 * cu2 * cos(lam), 2)) AS ss,
        su1 * su2 + cu1 * cu2 * cos(lam) AS cs FROM s0),
i1b AS (SELECT *, atan2(ss, cs) AS sg, CASE WHEN ss = 0 THEN 0 ELSE cu1 * cu2 * sin(lam) / ss END AS sa FROM i1a),
i1c AS (SELECT *, 1 - sa * sa AS c2a FROM i1b),
i1d AS (SELECT *, CASE WHEN c2a = 0 THEN 0 ELSE cs - 2 * su1 * su2 / c2a END AS c2m,
        1 / 298.257223563 / 16 * c2a * (4 + 1 / 298.257223563 * (4 - 3 * c2a)) AS cc FROM i1c),
s1 AS (SELECT trip_id, l, su1, cu1, su2, cu2,
        l + (1 - cc) * (1 / 298.257223563) * sa * (sg + cc * ss * (c2m + cc * cs * (-1 + 2 * c2m * c2m))) AS lam FROM i1d),
i2a AS (SELECT *, sqrt(pow(cu2 * sin(lam), 2) + pow(cu1 * su2 - su1 * cu2 * cos(lam), 2)) AS ss,
        su1 * su2 + cu1 * cu2 * cos(lam) AS cs FROM s1),
i2b AS (SELECT *, atan2(ss, cs) AS sg, CASE WHEN ss = 0 THEN 0 ELSE cu1 * cu2 * sin(lam) / ss END AS sa FROM i2a),
i2c AS (SELECT *, 1 - sa * sa AS c2a FROM i2b),
i2d AS (SELECT *, CASE WHEN c2a = 0 THEN 0 ELSE cs - 2 * su1 * su2 / c2a END AS c2m,
        1 / 298.257223563 / 16 * c2a * (4 + 1 / 298.257223563 * (4 - 3 * c2a)) AS cc FROM i2c),
s2 AS (SELECT trip_id, l, su1, cu1, su2, cu2,
        l + (1 - cc) * (1 / 298.257223563) * sa * (sg + cc * ss * (c2m + cc * cs * (-1 + 2 * c2m * c2m))) AS lam FROM i2d),
i3a AS (SELECT *, sqrt(pow(cu2 * sin(lam), 2) + pow(cu1 * su2 - su1 * cu2 * cos(lam), 2)) AS ss,
        su1 * su2 + cu1 * cu2 * cos(lam) AS cs FROM s2),
i3b AS (SELECT *, atan2(ss, cs) AS sg, CASE WHEN ss = 0 THEN 0 ELSE cu1 * cu2 * sin(lam) / ss END AS sa FROM i3a),
i3c AS (SELECT *, 1 - sa * sa AS c2a FROM i3b),
i3d AS (SELECT *, CASE WHEN c2a = 0 THEN 0 ELSE cs - 2 * su1 * su2 / c2a END AS c2m,
        1 / 298.257223563 / 16 * c2a * (4 + 1 / 298.257223563 * (4 - 3 * c2a)) AS cc FROM i3c),
s3 AS (SELECT trip_id, l, su1, cu1, su2, cu2,
        l + (1 - cc) * (1 / 298.257223563) * sa * (sg + cc * ss * (c2m + cc * cs * (-1 + 2 * c2m * c2m))) AS lam FROM i3d),
i4a AS (SELECT *, sqrt(pow(cu2 * sin(lam), 2) + pow(cu1 * su2 - su1 * cu2 * cos(lam), 2)) AS ss,
        su1 * su2 + cu1 * cu2 * cos(lam) AS cs FROM s3),
i4b AS (SELECT *, atan2(ss, cs) AS sg, CASE WHEN ss = 0 THEN 0 ELSE cu1 * cu2 * sin(lam) / ss END AS sa FROM i4a),
i4c AS (SELECT *, 1 - sa * sa AS c2a FROM i4b),
i4d AS (SELECT *, CASE WHEN c2a = 0 THEN 0 ELSE cs - 2 * su1 * su2 / c2a END AS c2m,
        1 / 298.257223563 / 16 * c2a * (4 + 1 / 298.257223563 * (4 - 3 * c2a)) AS cc FROM i4c),
s4 AS (SELECT trip_id, l, su1, cu1, su2, cu2,
        l + (1 - cc) * (1 / 298.257223563) * sa * (sg + cc * ss * (c2m + cc * cs * (-1 + 2 * c2m * c2m))) AS lam FROM i4d),
i5a AS (SELECT *, sqrt(pow(cu2 * sin(lam), 2) + pow(cu1 * su2 - su1 * cu2 * cos(lam), 2)) AS ss,
        su1 * su2 + cu1 * cu2 * cos(lam) AS cs FROM s4),
i5b AS (SELECT *, atan2(ss, cs) AS sg, CASE WHEN ss = 0 THEN 0 ELSE cu1 * cu2 * sin(lam) / ss END AS sa FROM i5a),
i5c AS (SELECT *, 1 - sa * sa AS c2a FROM i5b),
i5d AS (SELECT *, CASE WHEN c2a = 0 THEN 0 ELSE cs - 2 * su1 * su2 / c2a END AS c2m,
        1 / 298.257223563 / 16 * c2a * (4 + 1 / 298.257223563 * (4 - 3 * c2a)) AS cc FROM i5c),
s5 AS (SELECT trip_id, l, su1, cu1, su2, cu2,
        l + (1 - cc) * (1 / 298.257223563) * sa * (sg + cc * ss * (c2m + cc * cs * (-1 + 2 * c2m * c2m))) AS lam FROM i5d),
i6a AS (SELECT *, sqrt(pow(cu2 * sin(lam), 2) + pow(cu1 * su2 - su1 * cu2 * cos(lam), 2)) AS ss,
        su1 * su2 + cu1 * cu2 * cos(lam) AS cs FROM s5),
i6b AS (SELECT *, atan2(ss, cs) AS sg, CASE WHEN ss = 0 THEN 0 ELSE cu1 * cu2 * sin(lam) / ss END AS sa FROM i6a),
i6c AS (SELECT *, 1 - sa * sa AS c2a FROM i6b),
i6d AS (SELECT *, CASE WHEN c2a = 0 THEN 0 ELSE cs - 2 * su1 * su2 / c2a END AS c2m,
        1 / 298.257223563 / 16 * c2a * (4 + 1 / 298.257223563 * (4 - 3 * c2a)) AS cc FROM i6c),
s6 AS (SELECT trip_id, l, su1, cu1, su2, cu2,
        l + (1 - cc) * (1 / 298.257223563) * sa * (sg + cc * ss * (c2m + cc * cs * (-1 + 2 * c2m * c2m))) AS lam FROM i6d),
ea AS (SELECT *, sqrt(pow(cu2 * sin(lam), 2) + pow(cu1 * su2 - su1 * cu2 * cos(lam), 2)) AS ss,
        su1 * su2 + cu1 * cu2 * cos(lam) AS cs FROM s6),
eb AS (SELECT *, atan2(ss, cs) AS sg, CASE WHEN ss = 0 THEN 0 ELSE cu1 * cu2 * sin(lam) / ss END AS sa FROM ea),
ec AS (SELECT *, 1 - sa * sa AS c2a FROM eb),
ed AS (SELECT *, CASE WHEN c2a = 0 THEN 0 ELSE cs - 2 * su1 * su2 / c2a END AS c2m,
        1 / 298.257223563 / 16 * c2a * (4 + 1 / 298.257223563 * (4 - 3 * c2a)) AS cc FROM ec),
u AS (SELECT *, c2a * (6378137.0 * 6378137.0 - (1 - 1 / 298.257223563) * 6378137.0 * (1 - 1 / 298.257223563) * 6378137.0) / ((1 - 1 / 298.257223563) * 6378137.0 * (1 - 1 / 298.257223563) * 6378137.0) AS u2 FROM ed),
v AS (SELECT *, 1 + u2 / 16384 * (4096 + u2 * (-768 + u2 * (320 - 175 * u2))) AS aa,
        u2 / 1024 * (256 + u2 * (-128 + u2 * (74 - 47 * u2))) AS bb FROM u),
w AS (SELECT *, (1 - 1 / 298.257223563) * 6378137.0 * aa * (sg - bb * ss * (c2m + bb / 4 * (cs * (-1 + 2 * c2m * c2m)
        - bb / 6 * c2m * (-3 + 4 * ss * ss) * (-3 + 4 * c2m * c2m)))) AS m FROM v)
SELECT p.seq, p.prev_seq, w.m AS metres, (epoch_us(p.ts) - epoch_us(p.pts)) / 1e6 AS seconds,
       CASE WHEN p.ts <> p.pts THEN w.m / ((epoch_us(p.ts) - epoch_us(p.pts)) / 1e6) END AS speed_mps
FROM p JOIN w ON w.trip_id = p.seq
