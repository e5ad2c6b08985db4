SELECT line_id, source_file,
    CASE
        WHEN NOT is_well_formed THEN 'malformed'
        WHEN bool_or(column_name = 'cal_year' AND content IS NOT NULL AND whole IS NULL) THEN 'cal_year_type_mismatch'
        WHEN bool_or(column_name = 'cal_month' AND content IS NOT NULL AND whole IS NULL) THEN 'cal_month_type_mismatch'
        WHEN bool_or(column_name = 'volume_liters' AND content IS NOT NULL AND amount IS NULL)
            THEN 'volume_liters_type_mismatch'
        WHEN bool_or(column_name = 'total_bill_value' AND content IS NOT NULL AND amount IS NULL)
            THEN 'total_bill_value_type_mismatch'
        ELSE 'ok'
    END AS status,
    max(content) FILTER (column_name = 'outlet_id') AS outlet_id,
    max(whole) FILTER (column_name = 'cal_year') AS cal_year,
    max(whole) FILTER (column_name = 'cal_month') AS cal_month,
    max(content) FILTER (column_name = 'distributor_id') AS distributor_id,
    max(content) FILTER (column_name = 'sku_id') AS sku_id,
    max(amount) FILTER (column_name = 'volume_liters') AS volume_liters,
    max(amount) FILTER (column_name = 'total_bill_value') AS total_bill_value
FROM delivery_fields
GROUP BY line_id, source_file, is_well_formed
