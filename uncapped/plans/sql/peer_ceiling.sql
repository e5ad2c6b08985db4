SELECT outlet_type || '_' || distributor_id AS peer_group, quantile_cont(max_vol, 0.9) AS peer_p90_unconstrained,
    median(max_vol) AS peer_median_unconstrained, count(*) AS peer_n_unconstrained
FROM listed_sales
JOIN constraint_detection USING (outlet_id)
WHERE NOT is_constrained
GROUP BY ALL
