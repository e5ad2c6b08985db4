SELECT row_id, outlet_id, outlet_type, outlet_size, cooler_count FROM outlet_verdicts WHERE reason IS NULL
