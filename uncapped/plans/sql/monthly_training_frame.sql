SELECT outlet_id, cal_year, cal_month, year_offset, month_sin, month_cos,
    coalesce(lag_1, filler) AS lag_1, coalesce(lag_3, filler) AS lag_3, coalesce(lag_6, filler) AS lag_6,
    coalesce(rolling_3, filler) AS rolling_3, coalesce(rolling_6, filler) AS rolling_6,
    cooler_count, latitude, longitude, coalesce(holiday_count, 0) AS holiday_count,
    places.* EXCLUDE (outlet_id), peers.* EXCLUDE (peer_group, cal_month),
    distributor_id, outlet_type, outlet_size, peer_group, f.volume_liters, constrained_share
FROM (SELECT *, median(volume_liters) OVER () AS filler FROM outlet_month_frame) f
JOIN lag_features USING (outlet_id, cal_year, cal_month)
JOIN peer_features peers USING (peer_group, cal_month)
JOIN silver_coordinates USING (outlet_id)
JOIN poi_features places USING (outlet_id)
LEFT JOIN holiday_counts USING (cal_year, cal_month)
WHERE cal_year <= 2025
