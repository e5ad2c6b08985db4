WITH firsts AS (
    SELECT outlet_id, cal_year, cal_month, arg_min(distributor_id, row_id) AS distributor_id,
        avg(is_constrained::INT) AS constrained_share
    FROM silver_transactions
    JOIN constraint_detection USING (outlet_id)
    GROUP BY ALL
)
SELECT outlet_id, cal_year, cal_month, volume_liters, outlet_type, outlet_size, cooler_count, distributor_id,
    outlet_type || '_' || distributor_id AS peer_group, constrained_share
FROM monthly_rollup
JOIN firsts USING (outlet_id, cal_year, cal_month)
WHERE cal_month BETWEEN 1 AND 12
