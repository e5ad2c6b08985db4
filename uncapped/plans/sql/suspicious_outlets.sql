SELECT outlet_id, max_vol, n_months AS n_rows, round(ceiling_hitting_rate * n_months)::BIGINT AS n_near_ceiling,
    ceiling_hitting_rate, count(*) OVER () AS n_suspicious
FROM constraint_detection
WHERE ceiling_hitting_rate > 0.3
