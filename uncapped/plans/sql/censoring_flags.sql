SELECT outlet_id, count(*) AS n_months,
    if(avg(volume_liters) = 0, 0, stddev_samp(volume_liters) / avg(volume_liters)) AS cv,
    1 - count(DISTINCT volume_liters) / count(*) AS repeat_r,
    count(*) FILTER (volume_liters % 10 = 0) / count(*) AS round_r,
    if(cv < 0.15, 1, 0) + if(repeat_r > 0.5, 1, 0) + if(round_r > 0.7, 1, 0) >= 2 AS is_censored
FROM monthly_rollup
GROUP BY outlet_id
