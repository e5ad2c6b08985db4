WITH logs AS (
    SELECT ln(1 + volume_liters) AS x FROM calendar_month_volume
), numbered AS (
    SELECT min(x) AS low, max(x) AS high, if(low = high, 1, 100) AS n, unnest(range(1, n + 1))::INT AS bin
    FROM logs
    HAVING count(*) > 0
), bins AS (
    SELECT bin, n, low + (bin - 1) * ((high - low) / n) AS lower_edge, low + bin * ((high - low) / n) AS upper_edge
    FROM numbered
)
SELECT bin, lower_edge, upper_edge, count(x) AS n_values
FROM bins
LEFT JOIN logs ON x >= lower_edge AND x < if(bin = n, 'Infinity'::DOUBLE, upper_edge)
GROUP BY ALL
