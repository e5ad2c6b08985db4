WITH by_month AS (
    SELECT peer_group, cal_month, median(volume_liters) AS peer_month_median,
        quantile_cont(volume_liters, 0.75) AS peer_month_p75, quantile_cont(volume_liters, 0.9) AS peer_month_p90
    FROM outlet_month_frame
    GROUP BY ALL
), overall AS (
    SELECT peer_group, median(volume_liters) AS peer_overall_median, quantile_cont(volume_liters, 0.9) AS peer_overall_p90
    FROM outlet_month_frame
    GROUP BY ALL
)
SELECT * FROM by_month JOIN overall USING (peer_group)
