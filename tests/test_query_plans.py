"""Tests for the physical plan properties that affect job scalability."""

import re

import pytest
from pyspark.sql import DataFrameWriter

from uncapped.cli import discover_jobs

NESTED_LOOP_OR_ROW_UDF = re.compile(
    "CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython"
)
UNPARTITIONED_WINDOW = re.compile(
    r"Window .*\n(.*Sort .*\n)?.*Exchange SinglePartition"
)


def get_physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def plans_of(spark, small_dir, monkeypatch):
    """Return a function that runs a job and returns the physical plans of its result and all its Parquet writes."""
    write_plans = []
    original_write = DataFrameWriter.parquet

    def capture_plan_and_write(writer, *args, **kwargs):
        write_plans.append(get_physical_plan(writer._df))
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    return lambda job_name: "\n".join(
        [get_physical_plan(discover_jobs()[job_name](spark, small_dir)), *write_plans]
    )


@pytest.mark.parametrize(
    "name",
    [
        "outlet_targets",
        "peer_headroom",
        "suspicious_outlets",
        "log_density",
        "regression_metrics",
        "segment_matrix",
        "residual_detail",
    ],
)
def test_no_nested_loop_row_udf_or_unpartitioned_window(plans_of, name):
    plans = plans_of(name)
    assert not NESTED_LOOP_OR_ROW_UDF.search(plans)
    assert not UNPARTITIONED_WINDOW.search(plans)


def test_regex_detects_unpartitioned_window(spark):
    assert UNPARTITIONED_WINDOW.search(
        get_physical_plan(spark.range(9).selectExpr("row_number() OVER (ORDER BY -id)"))
    )


def test_no_window_over_transaction_rows(plans_of):
    assert "Window" not in plans_of("gold_with_peers")


def test_no_broadcast_join_or_single_task_top_k_above_broadcast_threshold(
    plans_of, no_broadcast
):
    plans = plans_of("gold_with_peers")
    assert "_salt" in plans and "BroadcastHashJoin" not in plans
    assert "TakeOrderedAndProject" not in plans


def test_raw_transactions_are_scanned_once(plans_of):
    assert (
        len(
            re.findall(
                r"FileScan parquet \[row_id#\w+,outlet_id#\w+,cal_year",
                plans_of("forecast_frame"),
            )
        )
        == 1
    )


def test_scan_uses_predicate_pushdown_and_column_pruning(plans_of):
    (scan,) = re.findall("FileScan.*", plans_of("calibration_bins"))
    assert "EqualTo(model_name,constraint)" in scan
    assert scan.endswith("struct<model_name:string,y_true:double,y_pred:double>")


def test_table_profile_aggregates_one_column_at_a_time(plans_of):
    plans = plans_of("table_profile")
    assert "Expand" not in plans and not re.search("ReadSchema: struct<[^>]*,", plans)
