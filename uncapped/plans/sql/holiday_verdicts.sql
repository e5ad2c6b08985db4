-- Every raw holiday with the first rule that removes it, if any, and whether it is a complete, repeated row.
WITH marked AS (
    SELECT *, coalesce(holiday_date <> '' AND holiday_type <> '', false) AS is_complete,
        regexp_full_match(holiday_date, '\d{4}-\d{2}-\d{2}') AND try_cast(holiday_date AS DATE) IS NOT NULL AS is_day
    FROM holiday_list
)
SELECT *,
    is_complete AND count(*) OVER same_row > 1 AS is_repeated,
    CASE
        WHEN NOT is_complete THEN 'null_in_mandatory_field'
        WHEN row_id > min(row_id) OVER same_row THEN 'duplicated_record'
        WHEN NOT is_day THEN 'holiday_date_type_mismatch'
    END AS reason
FROM marked
WINDOW same_row AS (PARTITION BY holiday_date, holiday_type)
