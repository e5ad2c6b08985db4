WITH numbers AS (
    SELECT COLUMNS('^(cal_|poi_|volume_liters|total_bill_value|cooler_count|latitude|longitude)')::DOUBLE
    FROM (SELECT 1) LEFT JOIN master_features ON true
)
SELECT column_name, min(v) AS min_value, max(v) AS max_value,
    CASE
        WHEN column_name[:4] NOT IN ('cal_', 'poi_') THEN if(max(abs(v - v::FLOAT::DOUBLE)) > 0.0005, 'double', 'float')
        WHEN min(v) < -2147483648 OR max(v) > 2147483647 THEN 'bigint'
        WHEN min(v) < -32768 OR max(v) > 32767 THEN 'int'
        WHEN min(v) < -128 OR max(v) > 127 THEN 'smallint'
        ELSE 'tinyint'
    END AS narrow_type
FROM numbers UNPIVOT INCLUDE NULLS (v FOR column_name IN (COLUMNS(*)))
GROUP BY column_name
