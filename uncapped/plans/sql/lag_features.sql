WITH pairs AS (
    SELECT f.outlet_id, f.cal_year, f.cal_month, f.volume_liters, other.volume_liters AS earlier,
        (f.cal_year::BIGINT - other.cal_year) * 12 + f.cal_month - other.cal_month AS age
    FROM outlet_month_frame f
    JOIN outlet_month_frame other USING (outlet_id)
)
SELECT outlet_id, cal_year, cal_month, volume_liters,
    cal_year - min(cal_year) OVER () AS year_offset,
    round(sin(2 * pi() * cal_month / 12), 9) AS month_sin, round(cos(2 * pi() * cal_month / 12), 9) AS month_cos,
    max(earlier) FILTER (age = 1) AS lag_1, max(earlier) FILTER (age = 3) AS lag_3, max(earlier) FILTER (age = 6) AS lag_6,
    avg(earlier) FILTER (age BETWEEN 1 AND 3) AS rolling_3, avg(earlier) FILTER (age BETWEEN 1 AND 6) AS rolling_6
FROM pairs
GROUP BY outlet_id, cal_year, cal_month, volume_liters
