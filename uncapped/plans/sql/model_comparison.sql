WITH figures AS (
    SELECT * FROM (SELECT model_name, mae, rmse, mape, r2, n_samples::DOUBLE AS n_samples FROM regression_metrics)
    UNPIVOT (figure FOR metric IN (mae, rmse, mape, r2, n_samples))
)
SELECT metric, max(figure) FILTER (model_name = 'constraint') AS constraint_value,
    max(figure) FILTER (model_name = 'frontier') AS frontier_value
FROM (VALUES ('mae'), ('rmse'), ('mape'), ('r2'), ('n_samples')) headline (metric)
LEFT JOIN figures USING (metric)
GROUP BY metric
