WITH past AS (
    SELECT outlet_id, outlet_type, volume_liters AS v,
        quantile_cont(volume_liters, 0.9) OVER (PARTITION BY outlet_type, outlet_size) AS cohort_p90
    FROM monthly_rollup
    WHERE cal_year <= 2024
), outlets AS (
    SELECT outlet_id, outlet_type,
        if(avg(v) = 0 OR stddev_samp(v) / avg(v) < 0.15, 1, 0) + if(1 - count(DISTINCT v) / count(*) > 0.5, 1, 0)
            + if(count(*) FILTER (v % 10 = 0) / count(*) > 0.7, 1, 0) >= 2 AS is_censored,
        if(is_censored, cohort_p90, max(v)) AS raw_target
    FROM past
    GROUP BY outlet_id, outlet_type, cohort_p90
), capped AS (
    SELECT *, least(raw_target, quantile_cont(raw_target, 0.99) OVER ()) AS target FROM outlets
)
SELECT outlet_type, is_censored, count(*) AS n_outlets, avg(target) AS mean_target, avg(volume_liters) AS mean_actual,
    avg(abs(volume_liters - target)) AS mae, count(*) FILTER (volume_liters - target > 1e-6) AS n_exceeded
FROM capped
JOIN monthly_rollup USING (outlet_id, outlet_type)
WHERE cal_year = 2025 AND cal_month = 1
GROUP BY ALL
