SELECT year(holiday_date)::INT AS cal_year, month(holiday_date)::INT AS cal_month, count(*) AS holiday_count
FROM silver_holidays
GROUP BY ALL
