SELECT least(floor(10 * risk), 9)::INT AS bin, count(*) AS n_samples, avg(risk) AS pred_mean, avg(y_true) AS true_mean,
    abs(pred_mean - true_mean) AS calibration_error
FROM (SELECT y_true, least(greatest(y_pred, 0), 1) AS risk FROM usable_pairs WHERE model_name = 'constraint')
GROUP BY bin
