WITH firsts AS (
    SELECT outlet_id, arg_min(outlet_type, row_id) AS outlet_type, arg_min(outlet_size, row_id) AS outlet_size
    FROM silver_outlets
    GROUP BY ALL
)
SELECT row_id, outlet_id, outlet_type, outlet_size, y_true AS actual_liters, y_pred AS predicted_liters,
    e AS residual_liters, abs(e) AS abs_error, 100 * abs(e) / nullif(abs(y_true + 1e-6), 0) AS ape_percent,
    row_number() OVER (ORDER BY abs(e) DESC, row_id) AS error_rank
FROM usable_pairs
LEFT JOIN firsts USING (outlet_id)
WHERE model_name = 'potential'
