SELECT row_id, outlet_row_id, outlet_id, mean_vol, max_vol, p90_vol, p10_vol, coalesce(cv, 0) AS cv,
    ceiling_hitting_rate, zero_month_rate, COLUMNS('^poi_'), holiday_count,
    CASE seasonality_index WHEN 'Favorable' THEN 1.2e0 WHEN 'Un-Favorable' THEN 0.8e0 ELSE 1e0 END AS season_mult,
    max_vol * season_mult AS jan_target
FROM master_features
JOIN constraint_detection USING (outlet_id)
WHERE NOT is_constrained
