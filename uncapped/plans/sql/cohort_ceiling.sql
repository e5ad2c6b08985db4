SELECT outlet_type, outlet_size, count(*) AS n_outlet_months, count(DISTINCT outlet_id) AS n_outlets,
    quantile_cont(volume_liters, 0.9) AS cohort_p90
FROM monthly_rollup
GROUP BY ALL
