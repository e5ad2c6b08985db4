WITH predictions AS (
    SELECT outlet_id, arg_max(y_pred, row_id) AS prediction
    FROM scored_pairs
    WHERE model_name = 'potential' AND NOT isnan(y_pred)
    GROUP BY ALL
)
SELECT outlet_id, target, season_mult, prediction,
    if(prediction IS NULL, NULL, greatest(prediction * season_mult, target, 0)) AS potential_liters,
    round_even(potential_liters * 100, 0) / 100 AS maximum_monthly_liters
FROM forecast_frame
LEFT JOIN predictions USING (outlet_id)
