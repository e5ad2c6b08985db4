SELECT row_id, try_cast(holiday_date AS DATE) AS holiday_date, holiday_type FROM holiday_verdicts WHERE reason IS NULL
