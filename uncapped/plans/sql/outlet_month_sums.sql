-- Clean volume per outlet, year and month, whether or not the outlet has a master row.
SELECT outlet_id, cal_year, cal_month, sum(volume_liters) AS volume_liters FROM silver_transactions GROUP BY ALL
