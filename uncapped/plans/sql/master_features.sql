SELECT s.* EXCLUDE (seasonality_index), latitude, longitude, seasonality_index,
    coalesce(holiday_count, 0) AS holiday_count, p.* EXCLUDE (outlet_id)
FROM listed_sales s
JOIN silver_coordinates USING (outlet_id)
JOIN poi_features p USING (outlet_id)
LEFT JOIN holiday_counts USING (cal_year, cal_month)
