SELECT min(row_id) AS kept_row_id, outlet_id, cal_year, cal_month, distributor_id, sku_id,
    max(row_id) AS last_row_id, count(*) AS n_copies, count(DISTINCT (volume_liters, total_bill_value)) AS n_versions
FROM transaction_verdicts
GROUP BY ALL
HAVING count(*) > 1
