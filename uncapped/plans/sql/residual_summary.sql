SELECT model_name, avg(-e) AS mean_residual, stddev_pop(e) AS std_residual, min(-e) AS min_residual,
    max(-e) AS max_residual, median(abs(e)) AS median_abs_residual
FROM usable_pairs
GROUP BY ALL
