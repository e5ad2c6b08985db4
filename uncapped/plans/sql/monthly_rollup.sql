WITH months AS (
    SELECT outlet_id, cal_year, cal_month,
        round(sum(volume_liters), 6) AS volume_liters, sum(total_bill_value) AS total_bill_value,
        arg_min(outlet_type, outlet_row_id) AS outlet_type, arg_min(outlet_size, outlet_row_id) AS outlet_size,
        arg_min(cooler_count, outlet_row_id) AS cooler_count
    FROM listed_sales
    GROUP BY ALL
)
SELECT *, max(volume_liters) OVER (PARTITION BY outlet_id) AS historical_max_volume FROM months
