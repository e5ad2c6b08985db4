-- Every raw transaction with the first rule that removes it, if any, and whether its key is repeated.
WITH normal AS (
    SELECT * REPLACE (
        nullif(outlet_id, '') AS outlet_id,
        nullif(distributor_id, '') AS distributor_id,
        nullif(sku_id, '') AS sku_id,
        if(isnan(volume_liters), NULL, volume_liters) AS volume_liters,
        if(isnan(total_bill_value), NULL, total_bill_value) AS total_bill_value
    )
    FROM transactions_history
)
SELECT *,
    count(*) OVER same_key > 1 AS is_repeated,
    CASE
        WHEN row_id > min(row_id) OVER same_key THEN 'duplicated_record'
        WHEN outlet_id IS NULL OR cal_year IS NULL OR cal_month IS NULL OR distributor_id IS NULL OR sku_id IS NULL
            OR volume_liters IS NULL OR total_bill_value IS NULL THEN 'null_in_mandatory_field'
        WHEN outlet_id NOT IN (SELECT outlet_id FROM silver_coordinates) THEN 'invalid_fk_outlet_id'
        WHEN distributor_id NOT IN (SELECT distributor_id FROM silver_seasonality) THEN 'invalid_fk_distributor_id'
        WHEN volume_liters < 0 THEN 'volume_liters_out_of_range'
        WHEN total_bill_value < 0 THEN 'total_bill_value_out_of_range'
    END AS reason
FROM normal
WINDOW same_key AS (PARTITION BY outlet_id, cal_year, cal_month, distributor_id, sku_id)
