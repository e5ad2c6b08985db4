SELECT * FROM shape_distances WHERE distance_m <= 1500
