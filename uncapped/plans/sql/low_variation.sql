SELECT outlet_id, avg(volume_liters) AS mean_volume, stddev_samp(volume_liters) AS std_volume,
    min(volume_liters) AS min_volume, max(volume_liters) AS max_volume,
    std_volume / (mean_volume + 1e-8) AS cv, coalesce(cv < 0.1, false) AS is_low_variation
FROM outlet_month_sums
GROUP BY outlet_id
