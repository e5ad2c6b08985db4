SELECT outlet_id, avg(v) AS mean_vol, max(v) AS max_vol, min(v) AS min_vol, stddev_samp(v) AS std_vol,
    count(*) AS n_months, quantile_cont(v, 0.9) AS p90_vol, quantile_cont(v, 0.1) AS p10_vol,
    std_vol / nullif(mean_vol, 0) AS cv,
    mean_vol / (max_vol + 1e-8) AS utilization,
    count(*) FILTER (v >= 0.95e0 * peak) / count(*) AS ceiling_hitting_rate,
    count(*) FILTER (v = 0) / count(*) AS zero_month_rate,
    if(cv < 0.15, 0.3e0, 0) + if(ceiling_hitting_rate > 0.4, 0.4e0, 0) + if(zero_month_rate < 0.3, 0.25e0, 0)
        AS constraint_score,
    constraint_score > 0.4e0 AS is_constrained
FROM (SELECT outlet_id, volume_liters AS v, max(v) OVER (PARTITION BY outlet_id) AS peak FROM silver_transactions)
GROUP BY outlet_id
