-- The clean outlets in the Web Mercator plane, unrounded.
SELECT outlet_id, 6378137 * radians(longitude) AS x, 6378137 * ln(tan(pi() / 4 + radians(latitude) / 2)) AS y
FROM silver_coordinates
WHERE abs(latitude) < 90
