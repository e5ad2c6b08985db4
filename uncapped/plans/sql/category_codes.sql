SELECT column_name, category, (row_number() OVER (PARTITION BY column_name ORDER BY category) - 1)::INT AS category_code,
    count(*) AS n_rows
FROM outlet_month_frame UNPIVOT (category FOR column_name IN (distributor_id, outlet_type, outlet_size, peer_group))
GROUP BY column_name, category
