WITH shared AS (
    SELECT outlet_id, cal_year, cal_month, latitude, longitude,
        arg_min(seasonality_index, row_id) FILTER (seasonality_index IS NOT NULL) AS seasonality_index,
        holiday_count, COLUMNS('^poi_')
    FROM master_features
    GROUP BY ALL
)
SELECT m.*, shared.* EXCLUDE (outlet_id, cal_year, cal_month), is_censored, cohort_p90
FROM monthly_rollup m
JOIN shared USING (outlet_id, cal_year, cal_month)
JOIN censoring_flags USING (outlet_id)
JOIN cohort_ceiling USING (outlet_type, outlet_size)
