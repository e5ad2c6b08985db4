-- The distance from every outlet to every relevant map shape whose bounding box is within the greatest radius in use.
WITH paths AS (
    SELECT shape_id, poi_type, coalesce(is_area, false) AS is_area,
        unnest(paths) AS path, generate_subscripts(paths, 1) AS path_number
    FROM map_shapes JOIN poi_classify ON feature_kind = 'shape' AND feature_id = shape_id
), degrees AS MATERIALIZED (
    SELECT * FROM (SELECT * EXCLUDE (path), unnest(path) AS v, generate_subscripts(path, 1) AS step FROM paths)
    QUALIFY bool_and(coalesce(abs(v.lat) < 90 AND abs(v.lon) <= 180, false)) OVER (PARTITION BY shape_id)
), vertices AS (
    SELECT *, 6378137 * radians(v.lon) AS x1, 6378137 * ln(tan(pi() / 4 + radians(v.lat) / 2)) AS y1 FROM degrees
), segments AS (
    SELECT shape_id, poi_type, is_area, x1, y1,
        coalesce(lead(x1) OVER walk, if(is_area, first(x1) OVER walk, x1)) AS x2,
        coalesce(lead(y1) OVER walk, if(is_area, first(y1) OVER walk, y1)) AS y2
    FROM vertices
    WINDOW walk AS (PARTITION BY shape_id, path_number ORDER BY step)
), boxes AS (
    SELECT shape_id, min(x1) - 3001 AS west, max(x1) + 3001 AS east, min(y1) - 3001 AS south, max(y1) + 3001 AS north
    FROM vertices
    GROUP BY ALL
), pairs AS (
    SELECT *, x2 - x1 AS dx, y2 - y1 AS dy,
        if(dx = 0 AND dy = 0, 0, least(1, greatest(0, ((x - x1) * dx + (y - y1) * dy) / (dx * dx + dy * dy)))) AS t
    FROM projected_outlets
    JOIN boxes ON x BETWEEN west AND east AND y BETWEEN south AND north
    JOIN segments USING (shape_id)
)
SELECT outlet_id, shape_id, poi_type,
    CASE
        WHEN count(*) FILTER (is_area AND (y1 > y) <> (y2 > y) AND x < x1 + (y - y1) / dy * dx) % 2 = 1 THEN 0
        ELSE min(sqrt(pow(x - x1 - t * dx, 2) + pow(y - y1 - t * dy, 2)))
    END AS distance_m
FROM pairs
GROUP BY ALL
