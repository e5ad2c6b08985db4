SELECT row_id, outlet_row_id, outlet_id, volume_liters, max_vol, constraint_score, is_constrained, peer_group,
    peer_p90_unconstrained, peer_median_unconstrained, peer_n_unconstrained
FROM (SELECT *, outlet_type || '_' || distributor_id AS peer_group FROM listed_sales)
JOIN constraint_detection USING (outlet_id)
LEFT JOIN peer_ceiling USING (peer_group)
