WITH numbers AS (
    SELECT COLUMNS('^poi_')::DOUBLE FROM poi_features
    UNION ALL BY NAME SELECT volume_liters, total_bill_value FROM silver_transactions
    UNION ALL BY NAME SELECT NULL::DOUBLE AS volume_liters
)
SELECT column_name, count(v) AS n_values, avg(v) AS mean_value, stddev_samp(v) AS std_value, min(v) AS min_value,
    quantile_cont(v, 0.25) AS p25, quantile_cont(v, 0.5) AS p50, quantile_cont(v, 0.75) AS p75, max(v) AS max_value
FROM numbers UNPIVOT INCLUDE NULLS (v FOR column_name IN (COLUMNS(*)))
GROUP BY column_name
