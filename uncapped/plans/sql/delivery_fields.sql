-- One row per field of each delivery line that is neither a header nor empty: its text, and the numbers it reads as.
WITH body AS (
    SELECT *, regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^",]*),){7}') AS is_well_formed,
        regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^",]*),', 1) AS fields
    FROM delivery_lines
    QUALIFY line_id > min(line_id) OVER (PARTITION BY source_file) AND line_text <> ''
), cells AS (
    SELECT line_id, source_file, is_well_formed, unnest(if(is_well_formed, fields, [])) AS field,
        unnest(['outlet_id', 'cal_year', 'cal_month', 'distributor_id', 'sku_id', 'volume_liters', 'total_bill_value'])
            AS column_name
    FROM body
), unquoted AS (
    SELECT *, if(field[1] = '"', replace(field[2:-2], '""', '"'), field) AS plain FROM cells
)
SELECT line_id, source_file, is_well_formed, column_name,
    if(plain IN ('', 'NA', 'N/A', 'NULL', 'null', 'NaN', 'nan', 'None'), NULL, plain) AS content,
    if(regexp_full_match(content, ' *[+-]?\d{1,9} *'), try_cast(trim(content) AS INT), NULL) AS whole,
    if(
        regexp_full_match(content, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
            AND isfinite(try_cast(trim(content) AS DOUBLE)),
        try_cast(trim(content) AS DOUBLE), NULL
    ) AS amount
FROM unquoted
