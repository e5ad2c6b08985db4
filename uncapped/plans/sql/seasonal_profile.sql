SELECT cal_month, count(*) AS n_outlet_months, avg(volume_liters) AS mean_volume FROM outlet_month_sums GROUP BY ALL
