SELECT row_id, outlet_id, cal_year, cal_month, distributor_id, sku_id, volume_liters, total_bill_value
FROM transaction_verdicts
WHERE reason IS NULL
