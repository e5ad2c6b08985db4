SELECT source_file, column_name,
    CASE count(content)
        WHEN 0 THEN 'empty' WHEN count(whole) THEN 'integer' WHEN count(amount) THEN 'double' ELSE 'string'
    END AS inferred_type,
    count(content) AS n_values, count(*) - count(content) AS n_missing
FROM delivery_fields
WHERE is_well_formed
GROUP BY source_file, column_name
