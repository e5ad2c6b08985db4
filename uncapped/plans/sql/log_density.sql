WITH logs AS (
    SELECT ln(1 + volume_liters) AS x FROM calendar_month_volume
), grid AS (
    SELECT min(x) AS low, max(x) AS high, stddev_samp(x) * pow(count(*), -0.2) AS h,
        unnest(range(1, 201))::INT AS grid_point
    FROM logs
    HAVING min(x) < max(x)
), curve AS (
    SELECT grid_point, low + (grid_point - 1) * (high - low) / 199 AS log_volume, h FROM grid
), heights AS (
    SELECT *, (SELECT avg(exp(-pow((log_volume - x) / h, 2) / 2)) FROM logs) / (h * sqrt(2 * pi())) AS height FROM curve
)
SELECT grid_point, log_volume, if(height < 1e-12, 0, height) AS density FROM heights
