SELECT distributor_id, outlet_type, count(*) AS n_outlets, count(*) FILTER (is_censored) AS n_censored,
    sum(historical_max_volume) AS best_month_liters, sum(t.target) AS target_liters,
    round(sum(greatest(t.target - historical_max_volume, 0)), 6) AS hidden_liters
FROM outlet_targets t
JOIN forecast_frame USING (outlet_id)
GROUP BY ALL
