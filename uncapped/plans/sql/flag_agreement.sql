SELECT is_censored, is_constrained, is_low_variation, count(*) AS n_outlets,
    count(*) / sum(count(*)) OVER () AS outlet_share, avg(constraint_score) AS mean_constraint_score
FROM censoring_flags
JOIN constraint_detection USING (outlet_id)
JOIN low_variation USING (outlet_id)
GROUP BY is_censored, is_constrained, is_low_variation
