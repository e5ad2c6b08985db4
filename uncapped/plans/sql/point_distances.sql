-- The distance from every outlet to every relevant map point, up to the greatest radius in use.
WITH points AS MATERIALIZED (
    SELECT poi_id, poi_type,
        6378137 * radians(longitude) AS px, 6378137 * ln(tan(pi() / 4 + radians(latitude) / 2)) AS py
    FROM map_points JOIN poi_classify ON feature_kind = 'point' AND feature_id = poi_id
    WHERE abs(latitude) < 90 AND abs(longitude) <= 180
)
SELECT outlet_id, poi_id, poi_type, sqrt((x - px) * (x - px) + (y - py) * (y - py)) AS distance_m
FROM projected_outlets JOIN points ON px BETWEEN x - 3001 AND x + 3001
WHERE distance_m <= 3000
