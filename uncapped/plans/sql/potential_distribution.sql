SELECT column_name, count(v) AS n_values, avg(v) AS mean_value, stddev_samp(v) AS std_value, min(v) AS min_value,
    quantile_cont(v, 0.25) AS p25, quantile_cont(v, 0.5) AS p50, quantile_cont(v, 0.75) AS p75, max(v) AS max_value
FROM (SELECT target, prediction, potential_liters FROM final_potential UNION ALL SELECT NULL, NULL, NULL)
    UNPIVOT INCLUDE NULLS (v FOR column_name IN (target, prediction, potential_liters))
GROUP BY column_name
