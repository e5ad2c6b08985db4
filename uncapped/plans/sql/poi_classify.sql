WITH features AS (
    SELECT 'point' AS feature_kind, poi_id AS feature_id, amenity, highway, shop, tourism FROM map_points
    UNION ALL SELECT 'shape', shape_id, amenity, highway, shop, tourism FROM map_shapes
)
SELECT feature_kind, feature_id,
    CASE
        WHEN tourism IN ('attraction', 'hotel', 'guest_house') THEN 'tourism'
        WHEN shop = 'supermarket' THEN 'supermarket'
        WHEN highway = 'bus_stop' THEN 'bus_stop'
        WHEN amenity IN ('school', 'hospital') THEN amenity
        WHEN amenity = 'marketplace' THEN 'market'
    END AS poi_type
FROM features
WHERE poi_type IS NOT NULL
