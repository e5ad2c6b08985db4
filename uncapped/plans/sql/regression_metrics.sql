SELECT model_name, avg(abs(e)) AS mae, sqrt(avg(e * e)) AS rmse,
    avg(abs(e) / greatest(abs(y_true), 2.220446049250313e-16)) AS mape,
    coalesce(rmse / nullif(max(y_true) - min(y_true), 0), 0) AS normalized_rmse,
    CASE
        WHEN count(*) = 1 THEN NULL
        WHEN min(y_true) = max(y_true) THEN if(max(abs(e)) = 0, 1, 0)
        ELSE 1 - avg(e * e) / var_pop(y_true)
    END AS r2,
    coalesce(mae / nullif(avg(step), 0), 0) AS mase, avg(e) AS bias, median(abs(e)) AS median_ae,
    min(y_true) AS min_value, max(y_true) AS max_value, avg(y_true) AS mean_value, count(*) AS n_samples
FROM (SELECT *, abs(y_true - lag(y_true) OVER (PARTITION BY model_name ORDER BY row_id)) AS step FROM usable_pairs)
GROUP BY model_name
