-- Every cell of the five raw sources as text, null if it is missing, with the kind of its column.
WITH cells AS (
    SELECT 'transactions_history' AS dataset, * FROM (SELECT COLUMNS(*)::VARCHAR FROM transactions_history)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'outlet_master', * FROM (SELECT COLUMNS(*)::VARCHAR FROM outlet_master)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'outlet_coordinates', * FROM (SELECT COLUMNS(*)::VARCHAR FROM outlet_coordinates)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'distributor_seasonality', * FROM (SELECT COLUMNS(*)::VARCHAR FROM distributor_seasonality)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'holiday_list', * FROM (SELECT COLUMNS(*)::VARCHAR FROM holiday_list)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
)
SELECT dataset, column_name,
    CASE
        WHEN column_name IN ('row_id', 'cal_year', 'cal_month', 'cooler_count') THEN 'integer'
        WHEN column_name IN ('volume_liters', 'total_bill_value', 'latitude', 'longitude') THEN 'float'
        WHEN column_name = 'received_at' THEN 'timestamp'
        ELSE 'text'
    END AS data_kind,
    CASE
        WHEN cell = '' OR (data_kind = 'float' AND cell IN ('nan', '-nan')) THEN NULL
        WHEN data_kind = 'float' AND cell = '-0.0' THEN '0.0'
        ELSE cell
    END AS content
FROM cells
