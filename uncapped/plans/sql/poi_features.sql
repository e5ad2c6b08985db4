SELECT outlet_id, n_bus_stop AS poi_bus_stop_1500m, n_hospital AS poi_hospital_1500m, n_market AS poi_market_1500m,
    n_school AS poi_school_1500m, n_supermarket AS poi_supermarket_1500m, n_tourism AS poi_tourism_1500m
FROM poi_radius_sweep
WHERE radius_m = 1500
