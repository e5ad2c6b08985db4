WITH orphans AS (
    SELECT 'transactions_history' AS child_table, 'outlet_coordinates' AS parent_table, outlet_id AS key_value, row_id
    FROM transactions_history ANTI JOIN outlet_coordinates USING (outlet_id)
    UNION ALL
    SELECT 'transactions_history', 'outlet_master', outlet_id, row_id
    FROM transactions_history ANTI JOIN outlet_master USING (outlet_id)
    UNION ALL
    SELECT 'outlet_master', 'outlet_coordinates', outlet_id, row_id
    FROM outlet_master ANTI JOIN outlet_coordinates USING (outlet_id)
    UNION ALL
    SELECT 'transactions_history', 'distributor_seasonality', distributor_id, row_id
    FROM transactions_history ANTI JOIN distributor_seasonality USING (distributor_id)
)
SELECT child_table, parent_table, key_value, count(*) AS n_rows, min(row_id) AS first_row_id
FROM orphans
WHERE key_value <> ''
GROUP BY ALL
