SELECT 'rows' AS section, 'transactions' AS item, count(*)::DOUBLE AS figure FROM silver_transactions
UNION ALL SELECT 'rows', 'outlets', count(*) FROM silver_outlets
UNION ALL (SELECT 'head', row_id::VARCHAR, volume_liters FROM silver_transactions ORDER BY row_id LIMIT 5)
UNION ALL SELECT 'histogram', bin::VARCHAR, n_values FROM log_histogram
UNION ALL SELECT 'coverage', 'mean', mean_months FROM history_coverage
UNION ALL SELECT 'low_variation', 'outlets', count(*) FILTER (is_low_variation) FROM low_variation
UNION ALL SELECT 'type_mean', outlet_type, mean_volume FROM volume_by_type
UNION ALL SELECT 'month_mean', cal_month::VARCHAR, mean_volume FROM seasonal_profile
