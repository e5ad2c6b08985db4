import math

import pytest

from tests.support import (
    assert_same_rows,
    read_csv_report,
    read_json_report,
    collect_sorted_rows,
)
from uncapped.operators import metrics
from uncapped.plans import evaluation


def create_valid_pairs(spark, actuals, predictions, row_ids=None):
    rows = zip(
        row_ids or range(len(actuals)), map(float, actuals), map(float, predictions)
    )
    schema = "model_name string, row_id long, y_true double, y_pred double"
    return metrics.filter_valid_pairs(
        spark.createDataFrame([("m", *row) for row in rows], schema)
    )


def test_regression_metrics_match_hand_computed_values(spark):
    result = (
        metrics.regression_metrics(
            create_valid_pairs(spark, [1, 2, math.nan, 4], [2, 2, 2, 2])
        )
        .first()
        .asDict()
    )
    expected = {
        "mae": 1,
        "rmse": math.sqrt(5 / 3),
        "mape": 0.5,
        "r2": -1 / 14,
        "mase": 2 / 3,
        "bias": -1 / 3,
    }
    assert {name: result[name] for name in expected} == pytest.approx(expected)


def test_r2_is_one_for_perfect_fit_to_constant_target(spark):
    result = metrics.regression_metrics(
        create_valid_pairs(spark, [0, 0], [0, 0])
    ).first()
    assert (result.r2, result.mape, result.mase, result.normalized_rmse) == (1, 0, 0, 0)


def test_metrics_job_raises_without_valid_pairs(spark, empty_dir):
    with pytest.raises(ValueError, match="nothing to evaluate"):
        evaluation.regression_metrics(spark, empty_dir)


def test_naive_errors_follow_row_id_order_for_sparse_ids(spark):
    row_ids = [-(2**63), -(2**47), -1, 0, 2**30 - 1, 2**30, 2**47, 2**63 - 1]
    naive_errors_df = metrics.compute_naive_errors(
        create_valid_pairs(spark, [0, 8, 1, 7, 2, 6, 3, 5], [0] * 8, row_ids)
    )
    assert collect_sorted_rows(naive_errors_df) == [("m", 8 + 7 + 6 + 5 + 4 + 3 + 2)]


def test_identical_actuals_fall_in_unbounded_top_band(spark):
    bands_df = metrics.compute_errors_by_volume_band(
        create_valid_pairs(spark, [5] * 4, [5] * 4)
    )
    assert collect_sorted_rows(bands_df, "band", "lower_edge", "upper_edge", "pct") == [
        (4, 5, None, 100)
    ]


def test_negative_actuals_are_excluded_from_bands_but_counted_in_percentages(spark):
    bands_df = metrics.errors_by_constraint_level(
        create_valid_pairs(spark, [-1, 0.25], [0, 7])
    )
    assert collect_sorted_rows(bands_df, "band", "pct", "pred_mean") == [(2, 50, 1)]


@pytest.mark.parametrize(
    ("job", "report"),
    [
        (evaluation.segment_matrix, "errors_by_volume"),
        (evaluation.constraint_matrix, "errors_by_constraint_level"),
        (evaluation.residual_summary, "residual_summary"),
        (evaluation.model_comparison, "model_comparison"),
    ],
)
def test_csv_report_matches_returned_rows(spark, small_dir, tmp_path, job, report):
    assert_same_rows(job(spark, small_dir, tmp_path), read_csv_report(tmp_path, report))


def test_residuals_are_written_in_descending_error_order(spark, small_dir, tmp_path):
    row_count = evaluation.residual_detail(spark, small_dir, tmp_path).count()
    report_pdf = read_csv_report(tmp_path, "residuals_by_outlet")
    assert list(report_pdf["error_rank"]) == list(range(1, row_count + 1))
    assert report_pdf["abs_error"].is_monotonic_decreasing


def test_model_assessment_is_written_as_nested_json(spark, small_dir, tmp_path):
    assessment_df = evaluation.model_assessment(spark, small_dir, tmp_path)
    report_rows = [
        (
            record["model_name"],
            record["performance"]["mae"],
            record["target"]["max"],
            record["residual"]["median"],
        )
        for record in read_json_report(tmp_path, "model_assessment")
    ]
    assert sorted(report_rows) == collect_sorted_rows(
        assessment_df, "model_name", "mae", "target_max", "residual_median"
    )
