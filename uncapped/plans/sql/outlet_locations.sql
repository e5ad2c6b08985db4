SELECT outlet_id, o.row_id AS outlet_row_id, outlet_type, outlet_size, cooler_count, latitude, longitude
FROM silver_outlets o
LEFT JOIN silver_coordinates USING (outlet_id)
