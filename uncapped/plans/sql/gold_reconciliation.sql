WITH matched AS (
    SELECT *, (SELECT count(*) FROM silver_outlets o WHERE o.outlet_id = t.outlet_id) AS m FROM silver_transactions t
)
SELECT cal_year, cal_month,
    count(*) AS silver_rows, sum(volume_liters) AS silver_liters,
    count(*) FILTER (m = 0) AS dropped_rows, coalesce(sum(volume_liters) FILTER (m = 0), 0) AS dropped_liters,
    sum(greatest(m - 1, 0))::BIGINT AS added_rows, sum(greatest(m - 1, 0) * volume_liters) AS added_liters,
    sum(m)::BIGINT AS gold_rows, sum(m * volume_liters) AS gold_liters
FROM matched
GROUP BY ALL
