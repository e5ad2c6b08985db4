WITH members AS (
    SELECT outlet_id, outlet_type || '_' || distributor_id AS peer_group, max_vol
    FROM outlet_targets
    JOIN forecast_frame USING (outlet_id)
    JOIN constraint_detection USING (outlet_id)
    WHERE is_constrained
)
SELECT members.*, peer_p90_unconstrained,
    if(peer_p90_unconstrained IS NULL, NULL, greatest(peer_p90_unconstrained - max_vol, 0)) AS headroom_liters,
    row_number() OVER (PARTITION BY peer_group ORDER BY max_vol, outlet_id) AS group_rank
FROM members
LEFT JOIN peer_ceiling USING (peer_group)
