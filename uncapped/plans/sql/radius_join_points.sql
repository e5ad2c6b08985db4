SELECT * FROM point_distances WHERE distance_m <= 1500
