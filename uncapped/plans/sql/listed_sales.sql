-- Every pair of a clean transaction and a master row of its outlet, with the season label if there is one.
SELECT t.row_id, o.row_id AS outlet_row_id, t.* EXCLUDE (row_id), outlet_type, outlet_size, cooler_count,
    seasonality_index
FROM silver_transactions t
JOIN silver_outlets o USING (outlet_id)
LEFT JOIN silver_seasonality USING (distributor_id, cal_year, cal_month)
