WITH counts AS (
    SELECT threshold, count(*) FILTER (y_pred >= threshold) AS n_alarms, count(*) FILTER (y_true >= 0.5) AS n_constrained,
        count(*) FILTER (y_pred >= threshold AND y_true >= 0.5) AS hits
    FROM (SELECT unnest(range(1, 10)) / 10 AS threshold)
    LEFT JOIN usable_pairs ON model_name = 'constraint'
    GROUP BY threshold
)
SELECT * EXCLUDE (hits), hits / nullif(n_alarms, 0) AS precision, hits / nullif(n_constrained, 0) AS recall,
    2 * hits / nullif(n_alarms + n_constrained, 0) AS f1
FROM counts
