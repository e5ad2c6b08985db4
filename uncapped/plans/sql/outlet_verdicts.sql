-- Every outlet row with the first rule that removes it, if any, and whether it is a complete, repeated row.
SELECT *,
    is_complete AND count(*) OVER same_row > 1 AS is_repeated,
    CASE
        WHEN NOT is_complete THEN 'null_in_mandatory_field'
        WHEN row_id > min(row_id) OVER same_row THEN 'duplicated_record'
        WHEN outlet_id NOT IN (SELECT outlet_id FROM silver_coordinates) THEN 'invalid_fk_outlet_id'
    END AS reason
FROM cleaned_outlet_labels
WINDOW same_row AS (PARTITION BY is_complete, outlet_id, outlet_type, outlet_size, cooler_count)
