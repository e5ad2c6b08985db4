WITH outlets AS (
    SELECT DISTINCT outlet_id, outlet_type, outlet_size,
        CASE outlet_size WHEN 'Medium' THEN 2 WHEN 'Large' THEN 3 WHEN 'Extra Large' THEN 4 ELSE 1 END AS outlet_size_ord,
        cooler_count, latitude, longitude, historical_max_volume, is_censored, cohort_p90,
        if(is_censored, cohort_p90, historical_max_volume) AS target
    FROM monthly_rollup
    JOIN silver_coordinates USING (outlet_id)
    JOIN censoring_flags USING (outlet_id)
    JOIN cohort_ceiling USING (outlet_type, outlet_size)
)
SELECT * REPLACE (least(target, (SELECT quantile_cont(target, 0.99) FROM outlets)) AS target) FROM outlets
