-- Every point of every usable grid setting.
WITH g AS (
  SELECT *, CASE WHEN lat_steps > 1 THEN (north - south) / (lat_steps - 1) ELSE 0 END AS dlat,
            CASE WHEN lon_steps > 1 THEN (east - west) / (lon_steps - 1) ELSE 0 END AS dlon
  FROM grid_specs
  WHERE south IS NOT NULL AND north IS NOT NULL AND west IS NOT NULL AND east IS NOT NULL
    AND lat_steps >= 1 AND lon_steps >= 1),
r AS (SELECT *, unnest(range(lat_steps)) AS rr FROM g),
c AS (SELECT *, unnest(range(lon_steps)) AS cc FROM r)
SELECT grid_name, rr * lon_steps + cc AS point_id, 'POINT_' || CAST(rr * lon_steps + cc AS VARCHAR) AS label,
       CAST(rr AS INTEGER) AS "row", CAST(cc AS INTEGER) AS col, south + rr * dlat AS lat, west + cc * dlon AS lon
FROM c
