WITH nearby AS (
    SELECT outlet_id, poi_type, distance_m FROM point_distances
    UNION ALL SELECT outlet_id, poi_type, distance_m FROM shape_distances
)
SELECT o.outlet_id, radius_m,
    count(*) FILTER (poi_type = 'bus_stop') AS n_bus_stop,
    count(*) FILTER (poi_type = 'hospital') AS n_hospital,
    count(*) FILTER (poi_type = 'market') AS n_market,
    count(*) FILTER (poi_type = 'school') AS n_school,
    count(*) FILTER (poi_type = 'supermarket') AS n_supermarket,
    count(*) FILTER (poi_type = 'tourism') AS n_tourism
FROM (SELECT outlet_id, unnest([500, 1500, 3000]) AS radius_m FROM silver_coordinates) o
LEFT JOIN nearby ON nearby.outlet_id = o.outlet_id AND distance_m <= radius_m
GROUP BY ALL
