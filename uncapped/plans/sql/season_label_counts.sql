SELECT seasonality_index, count(*) AS n_rows,
    row_number() OVER (ORDER BY count(*) DESC, seasonality_index)::INT AS frequency_rank
FROM listed_sales
WHERE seasonality_index IS NOT NULL
GROUP BY seasonality_index
