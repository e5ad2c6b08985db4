SELECT 'transactions_history' AS source_dataset, row_id, 'null_in_mandatory_field' AS failure_reason
FROM transaction_verdicts
WHERE outlet_id IS NULL OR cal_year IS NULL OR cal_month IS NULL OR distributor_id IS NULL OR sku_id IS NULL
    OR volume_liters IS NULL OR total_bill_value IS NULL
UNION ALL
SELECT 'transactions_history', row_id, 'volume_liters_out_of_range' FROM transactions_history WHERE volume_liters < 0
UNION ALL
SELECT 'transactions_history', row_id, 'total_bill_value_out_of_range' FROM transactions_history
WHERE total_bill_value < 0
UNION ALL
SELECT 'outlet_coordinates', row_id, 'null_in_mandatory_field' FROM coordinate_verdicts WHERE NOT is_complete
UNION ALL
SELECT 'outlet_coordinates', row_id, 'latitude_longitude_geo_out_of_bounds' FROM coordinate_verdicts WHERE NOT is_placed
UNION ALL
SELECT 'holiday_list', row_id, 'null_in_mandatory_field' FROM holiday_verdicts WHERE NOT is_complete
UNION ALL
SELECT 'holiday_list', row_id, 'holiday_date_type_mismatch' FROM holiday_verdicts WHERE holiday_date <> '' AND NOT is_day
