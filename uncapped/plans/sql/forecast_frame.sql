WITH latest AS (
    SELECT outlet_id, distributor_id FROM silver_transactions
    QUALIFY row_number() OVER (PARTITION BY outlet_id ORDER BY cal_year DESC, cal_month DESC, row_id DESC) = 1
), january AS (
    SELECT distributor_id, cal_year AS season_year, seasonality_index FROM silver_seasonality WHERE cal_month = 1
    QUALIFY cal_year = max(cal_year) OVER (PARTITION BY distributor_id)
)
SELECT outlet_id, target, distributor_id, season_year, seasonality_index,
    CASE seasonality_index WHEN 'Favorable' THEN 1.2e0 WHEN 'Un-Favorable' THEN 0.8e0 ELSE 1e0 END AS season_mult
FROM outlet_targets
JOIN latest USING (outlet_id)
LEFT JOIN january USING (distributor_id)
