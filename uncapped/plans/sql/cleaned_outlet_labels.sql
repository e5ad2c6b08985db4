-- Every raw outlet row with stripped and corrected labels, and whether it was complete before that.
WITH stripped AS (
    SELECT row_id, outlet_id, cooler_count,
        regexp_replace(outlet_type, '^[\pZ\t-\r\x{85}]+|[\pZ\t-\r\x{85}]+$', '', 'g') AS kind,
        regexp_replace(outlet_size, '^[\pZ\t-\r\x{85}]+|[\pZ\t-\r\x{85}]+$', '', 'g') AS size,
        coalesce(outlet_id <> '' AND outlet_type <> '' AND outlet_size <> '' AND cooler_count IS NOT NULL, false)
            AS is_complete
    FROM outlet_master
)
SELECT row_id, outlet_id,
    CASE
        WHEN kind = 'Bakry' THEN 'Bakery'
        WHEN kind = 'Grocry' THEN 'Grocery'
        WHEN kind = 'smmt' THEN 'SMMT'
        WHEN kind IN ('hotel', 'grocery', 'pharmacy', 'kiosk', 'bakery', 'eatery') THEN upper(kind[1]) || kind[2:]
        ELSE kind
    END AS outlet_type,
    CASE WHEN size = 'small' THEN 'Small' ELSE size END AS outlet_size,
    cooler_count, is_complete
FROM stripped
