WITH outlets AS (
    SELECT outlet_id, constraint_score, sum(volume_liters) AS liters
    FROM constraint_detection
    JOIN silver_transactions USING (outlet_id)
    GROUP BY ALL
)
SELECT threshold, count(outlet_id) AS n_constrained,
    n_constrained / nullif((SELECT count(*) FROM outlets), 0) AS outlet_share,
    coalesce(sum(liters), 0) / nullif((SELECT sum(liters) FROM outlets), 0) AS liters_share
FROM (SELECT unnest([0, 0.25, 0.3, 0.4, 0.6, 0.675, 0.8]::DOUBLE[]) AS threshold)
LEFT JOIN outlets ON constraint_score > threshold
GROUP BY threshold
