SELECT dataset,
    count(row_id) AS n_input,
    count(row_id) FILTER (reason IS NULL) AS n_silver,
    (SELECT count(*) FROM quarantine_rows WHERE source_dataset = dataset) AS n_quarantine_entries,
    count(row_id) FILTER (reason IS NOT NULL OR is_repeated) AS n_quarantined,
    count(row_id) FILTER (reason IS NULL AND is_repeated) AS n_both
FROM (
    VALUES ('transactions_history'), ('outlet_master'), ('outlet_coordinates'), ('distributor_seasonality'),
        ('holiday_list')
) sources (dataset)
LEFT JOIN source_verdicts USING (dataset)
GROUP BY dataset
