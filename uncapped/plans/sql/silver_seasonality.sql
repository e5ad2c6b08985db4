SELECT distributor_id, cal_year, cal_month, row_id, seasonality_index FROM seasonality_verdicts WHERE reason IS NULL
