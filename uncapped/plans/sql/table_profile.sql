SELECT dataset, column_name, data_kind,
    count(*) AS n_rows, count(content) AS n_present, count(DISTINCT content) AS n_distinct
FROM source_cells
GROUP BY ALL
