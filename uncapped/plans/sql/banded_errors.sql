-- Errors per band under two schemes: quartiles of each model's actuals, and fixed levels for clipped risks.
WITH schemes AS (
    SELECT 'quartile' AS scheme, model_name, y_true, y_pred, count(*) OVER model AS n,
        [0e0] || quantile_cont(y_true, [0.25, 0.5, 0.75]) OVER model AS edges
    FROM usable_pairs
    WINDOW model AS (PARTITION BY model_name)
    UNION ALL
    SELECT 'level', model_name, y_true, least(greatest(y_pred, 0), 1), count(*) OVER (), [0, 0.25, 0.5, 0.75]
    FROM usable_pairs
    WHERE model_name = 'constraint'
), banded AS (
    SELECT *, y_pred - y_true AS e, edges[band] AS lower_edge, edges[band + 1] AS upper_edge
    FROM (SELECT *, unnest([1, 2, 3, 4]) AS band FROM schemes)
    WHERE y_true >= lower_edge AND (band = 4 OR y_true < upper_edge)
)
SELECT scheme, model_name, band, lower_edge, upper_edge, count(*) AS n_samples, 100 * count(*) / max(n) AS pct,
    avg(y_true) AS actual_mean, avg(y_pred) AS pred_mean, avg(abs(e)) AS mae, sqrt(avg(e * e)) AS rmse,
    avg(abs(e) / greatest(abs(y_true), 2.220446049250313e-16)) AS mape,
    CASE
        WHEN count(*) = 1 THEN NULL
        WHEN min(y_true) = max(y_true) THEN if(max(abs(e)) = 0, 1, 0)
        ELSE 1 - avg(e * e) / var_pop(y_true)
    END AS r2
FROM banded
GROUP BY ALL
