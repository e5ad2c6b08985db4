SELECT count(*) AS n_outlets, avg(n) AS mean_months, stddev_samp(n) AS std_months, min(n) AS min_months,
    quantile_cont(n, 0.25) AS p25, quantile_cont(n, 0.5) AS p50, quantile_cont(n, 0.75) AS p75, max(n) AS max_months
FROM (SELECT count(DISTINCT cal_month) AS n FROM silver_transactions GROUP BY outlet_id)
