SELECT outlet_type, count(*) AS n_values, avg(volume_liters) AS mean_volume, median(volume_liters) AS median_volume,
    max(volume_liters) AS max_volume, row_number() OVER (ORDER BY mean_volume DESC, outlet_type)::INT AS mean_rank
FROM calendar_month_volume
JOIN silver_outlets USING (outlet_id)
GROUP BY outlet_type
