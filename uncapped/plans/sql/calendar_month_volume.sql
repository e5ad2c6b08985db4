SELECT outlet_id, cal_month, sum(volume_liters) AS volume_liters, count(DISTINCT cal_year) AS n_years
FROM silver_transactions
GROUP BY ALL
