SELECT outlet_id, row_id, latitude, longitude FROM coordinate_verdicts WHERE reason IS NULL
