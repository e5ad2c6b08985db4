SELECT model_name, n_samples, mae, rmse, 100 * mape AS mape_percent, r2, normalized_rmse, median_ae,
    min(y_true) AS target_min, max(y_true) AS target_max, avg(y_true) AS target_mean, stddev_pop(y_true) AS target_std,
    avg(e) AS residual_mean, stddev_pop(e) AS residual_std, min(e) AS residual_min, max(e) AS residual_max,
    median(e) AS residual_median
FROM usable_pairs
JOIN regression_metrics USING (model_name)
GROUP BY ALL
