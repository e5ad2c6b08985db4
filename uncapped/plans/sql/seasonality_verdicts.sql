-- Every raw season label with the first rule that removes it, if any, and whether its key is repeated.
SELECT *,
    count(*) OVER same_key > 1 AS is_repeated,
    CASE
        WHEN row_id > min(row_id) OVER same_key THEN 'duplicated_record'
        WHEN nullif(distributor_id, '') IS NULL OR cal_year IS NULL OR cal_month IS NULL
            OR nullif(seasonality_index, '') IS NULL THEN 'null_in_mandatory_field'
    END AS reason
FROM distributor_seasonality
WINDOW same_key AS (PARTITION BY nullif(distributor_id, ''), cal_year, cal_month)
