SELECT outlet_id, round(x, 3) AS x_m, round(y, 3) AS y_m FROM projected_outlets
