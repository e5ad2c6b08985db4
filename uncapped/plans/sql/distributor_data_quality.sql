SELECT coalesce(distributor_id, '') AS distributor_id, date_trunc('month', received_at)::DATE AS received_month,
    count(*) AS n_rows,
    count(*) FILTER (reason IS NULL) AS n_kept,
    count(*) FILTER (reason = 'duplicated_record') AS n_resent,
    count(*) FILTER (reason <> 'duplicated_record') AS n_invalid,
    n_kept / n_rows AS kept_share,
    count(*) FILTER (year(received_at) * 12 + month(received_at) - (cal_year::BIGINT * 12 + cal_month) >= 2) AS n_late
FROM transaction_verdicts
GROUP BY 1, 2
