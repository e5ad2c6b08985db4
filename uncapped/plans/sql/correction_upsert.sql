WITH changes AS (
    SELECT * FROM delivery_parse
    WHERE status = 'ok' AND COLUMNS(*) IS NOT NULL AND volume_liters >= 0 AND total_bill_value >= 0
        AND outlet_id IN (SELECT outlet_id FROM silver_coordinates)
        AND distributor_id IN (SELECT distributor_id FROM silver_seasonality)
    QUALIFY line_id = max(line_id) OVER (PARTITION BY outlet_id, cal_year, cal_month, distributor_id, sku_id)
)
SELECT outlet_id, cal_year, cal_month, distributor_id, sku_id,
    coalesce(c.volume_liters, t.volume_liters) AS volume_liters,
    coalesce(c.total_bill_value, t.total_bill_value) AS total_bill_value,
    CASE WHEN line_id IS NULL THEN 'kept' WHEN row_id IS NULL THEN 'inserted' ELSE 'updated' END AS change_kind, line_id
FROM silver_transactions t
FULL JOIN changes c USING (outlet_id, cal_year, cal_month, distributor_id, sku_id)
