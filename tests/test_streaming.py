"""Tests that streaming results match the batch jobs regardless of micro-batch boundaries and restarts."""

import os

import numpy as np
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.support import (
    Stopped,
    create_arrow_table,
    assert_same_rows,
    collect_sorted_rows,
    settings,
    create_source_df,
    stage_metrics,
    run_reference_sql,
)
from uncapped.operators import metrics
from uncapped.plans.warehouse import Warehouse
from uncapped.sources import files, tables
from uncapped.sources.lake import FAILURE_REASON_COLUMN
from uncapped.sources.scratch import materialize
from uncapped.streaming.errors import ErrorMonitor
from uncapped.streaming.job import read_source_stream
from uncapped.streaming.repeats import DuplicateTracker
from uncapped.streaming.surroundings import CatchmentStream
from uncapped.streaming.transactions import (
    ConstraintFlagSummary,
    MonthlyVolumeSummary,
    TransactionStream,
)


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a function that writes each Arrow table as one micro-batch file and returns a stream over the files."""
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()

    def write_batches(table_name, batches):
        for batch in batches:
            file_index = len(list(input_dir.iterdir()))
            pq.write_table(batch, input_dir / f"{file_index}.parquet")
            os.utime(
                input_dir / f"{file_index}.parquet",
                (1e9 + file_index, 1e9 + file_index),
            )
        return read_source_stream(spark, str(input_dir), table_name, files_per_batch=1)

    return write_batches


def split_into_ordered_batches(data_dir, table_name, num_batches):
    arrow_table = pq.read_table(f"{data_dir}/{table_name}.parquet").sort_by("row_id")
    return [
        arrow_table.take(indices)
        for indices in np.array_split(np.arange(len(arrow_table)), num_batches)
    ]


def run_with_restart(make_job, stream_df, commit_marker):
    """Fail a job between writing and committing a batch, then resume with a new instance to simulate a restart."""
    original_write_marker = files.write_marker

    def fail_on_commit_marker(spark, path, text=""):
        if commit_marker in path:
            raise Stopped
        original_write_marker(spark, path, text)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        StreamingQueryException, match="Stopped"
    ):
        patch.setattr(files, "write_marker", fail_on_commit_marker)
        make_job().catch_up(stream_df)
    resumed_job = make_job()
    resumed_job.catch_up(stream_df)
    return resumed_job


def get_rejected_rows(validation_pdf):
    return validation_pdf.dropna(subset="reason")[["row_id", "reason"]].rename(
        columns={"reason": FAILURE_REASON_COLUMN}
    )


@pytest.mark.parametrize(
    ("batches", "stop_at"),
    [(2, "silver/transactions_live"), (4, "constraint_flags_live")],
)
def test_transaction_stream_and_summaries_match_batch_results(
    spark, lake, odd_dir, deliver, batches, stop_at
):
    warehouse = Warehouse.open(spark, odd_dir)

    def make_job():
        summaries = MonthlyVolumeSummary(lake), ConstraintFlagSummary(lake)
        return TransactionStream(
            lake, warehouse.coordinates, warehouse.seasonality, summaries
        )

    stream_df = deliver(
        tables.TRANSACTIONS,
        split_into_ordered_batches(odd_dir, tables.TRANSACTIONS, batches),
    )
    job = run_with_restart(make_job, stream_df, f"{stop_at}/_commits/1")

    validation_pdf = run_reference_sql("transaction_verdicts", odd_dir)
    assert_same_rows(
        job.silver.read().drop("received_at"),
        run_reference_sql("silver_transactions", odd_dir),
    )
    assert_same_rows(
        job.quarantine.read().select("row_id", FAILURE_REASON_COLUMN),
        get_rejected_rows(validation_pdf),
    )

    valid_pdf = validation_pdf[validation_pdf["reason"].isna()]
    received_at = valid_pdf["received_at"].dt
    flagged_pdf = valid_pdf.assign(
        late=(received_at.year - valid_pdf["cal_year"]) * 12
        + received_at.month
        - valid_pdf["cal_month"]
        >= 2
    )
    expected_totals = flagged_pdf.groupby(
        list(tables.OUTLET_MONTH_KEYS), as_index=False
    ).agg(
        volume_liters=("volume_liters", "sum"),
        total_bill_value=("total_bill_value", "sum"),
        n_rows=("late", "size"),
        n_late_rows=("late", "sum"),
    )
    assert_same_rows(MonthlyVolumeSummary(lake).totals.read(), expected_totals)
    expected_stats = run_reference_sql("constraint_detection", odd_dir).drop(
        columns=["p90_vol", "p10_vol"]
    )
    assert_same_rows(
        ConstraintFlagSummary(lake).flags.read().select(*expected_stats.columns),
        expected_stats,
    )


def test_new_max_volume_clears_constraint_flag(spark, lake, deliver):
    flag_summary = ConstraintFlagSummary(lake)
    parent_dfs = create_source_df(
        spark, tables.COORDINATES, [(1, "O")]
    ), create_source_df(spark, tables.SEASONALITY, [(1, "D")])
    job = TransactionStream(lake, *parent_dfs, [flag_summary])
    transactions = [
        (i, "O", 2025, i, "D", "K", volume, 1.0)
        for i, volume in enumerate([50.0, 50.0, 50.0, 200.0])
    ]
    for batch_rows, expected in (
        (transactions[:3], (1.0, True)),
        (transactions[3:], (0.25, False)),
    ):
        job.catch_up(
            deliver(
                tables.TRANSACTIONS,
                [create_arrow_table(tables.TRANSACTIONS, batch_rows)],
            )
        )
        assert collect_sorted_rows(
            flag_summary.flags.read(), "ceiling_hitting_rate", "is_constrained"
        ) == [expected]


def test_catchment_stream_computes_poi_counts_for_new_outlets(
    spark, lake, odd_dir, deliver
):
    place_map = Warehouse.open(spark, odd_dir).place_map
    coordinates = pq.read_table(f"{odd_dir}/{tables.COORDINATES}.parquet").sort_by(
        "row_id"
    )
    stream_df = deliver(
        tables.COORDINATES, [coordinates[:4], coordinates[4:18], coordinates[18:]]
    )
    job = run_with_restart(
        lambda: CatchmentStream(lake, place_map),
        stream_df,
        "coordinates_live/_commits/1",
    )
    expected_pdf = (
        run_reference_sql("silver_coordinates", odd_dir)
        .drop(columns="row_id")
        .merge(run_reference_sql("poi_features", odd_dir))
    )
    assert_same_rows(job.counts.read(), expected_pdf)
    quarantined_df = job.quarantine.read().select("row_id", FAILURE_REASON_COLUMN)
    assert_same_rows(
        quarantined_df,
        get_rejected_rows(run_reference_sql("coordinate_verdicts", odd_dir)),
    )


def test_error_monitor_handles_out_of_order_batches(spark, lake, odd_dir, deliver):
    stream_df = deliver(
        tables.SCORED_PAIRS,
        reversed(split_into_ordered_batches(odd_dir, tables.SCORED_PAIRS, 3)),
    )
    job = run_with_restart(lambda: ErrorMonitor(lake), stream_df, "_commits/1")
    assert_same_rows(
        job.errors.read(),
        metrics.compute_monthly_errors(
            tables.read_table(spark, odd_dir, tables.SCORED_PAIRS)
        ),
    )


def test_duplicate_detection_avoids_shuffling_rows_with_unique_keys(spark):
    tracker = DuplicateTracker(["key"])
    batch_df = materialize(
        tracker.track(
            spark.range(20_000).selectExpr(
                "id AS row_id", "nullif(id % 19990, 3) AS key"
            )
        )
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1"}), stage_metrics(
        spark
    ) as stages:
        first_seen_ids, duplicate_ids = (
            sorted(row.row_id for row in df.collect()) for df in tracker.split(batch_df)
        )
    assert first_seen_ids == list(range(19_990)) and duplicate_ids == list(
        range(19_990, 20_000)
    )
    assert sum(stage.shuffleWriteRecords() for stage in stages) < 5000
