"""Check how much data the jobs read, shuffle and write when their tables are too large to broadcast."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from tests.support import (
    assert_same_rows,
    settings,
    stage_metrics,
    run_reference_sql,
    write_tables,
)
from uncapped.operators import constraints
from uncapped.operators.percentiles import aggregate_with_percentiles
from uncapped.operators.screening import ValidationChain
from uncapped.plans import gold, silver
from uncapped.plans.warehouse import Warehouse
from uncapped.sources import tables
from uncapped.sources.scratch import materialize

OUTLETS, SALES, COPIES = 2000, 120_000, 100


@pytest.fixture(autouse=True)
def small_broadcasts(spark):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "2k"}):
        yield


@pytest.fixture(scope="module")
def busy_dir(tmp_path_factory) -> str:
    """Write synthetic sales for many outlets, with the first `COPIES` transactions duplicated."""
    sales = [
        (
            f"O{n // 60}",
            2025,
            1,
            "D",
            f"K{n % 60}",
            n % 60 * 1.5,
            1.0,
            datetime(2025, 2, 1),
        )
        for n in range(SALES)
    ]
    sources = {
        tables.TRANSACTIONS: [
            (n, *sale) for n, sale in enumerate(sales + sales[:COPIES])
        ],
        tables.OUTLETS: [(n, f"O{n}", "Kiosk", "Small", 1) for n in range(OUTLETS)],
        tables.COORDINATES: [(n, f"O{n}", 1 + n / 100, 1.0) for n in range(OUTLETS)],
        tables.SEASONALITY: [(1, "D", 2025, 1, "Moderate")],
    }
    return write_tables(tmp_path_factory.mktemp("busy"), **sources)


@pytest.fixture
def sales(spark, busy_dir):
    return tables.read_table(spark, busy_dir, tables.TRANSACTIONS)


def test_collecting_duplicates_scans_table_at_most_three_times(spark, sales):
    with stage_metrics(spark) as stages:
        validated = (
            ValidationChain.of(sales)
            .deduplicate(tables.TRANSACTION_KEY, sift=True)
            .require_complete()
        )
        rejected_ids = sorted(row.row_id for row in validated.rejected.collect())
    assert rejected_ids == [*range(COPIES), *range(SALES, SALES + COPIES)]
    assert sum(stage.inputRecords() for stage in stages) < 3.5 * SALES


def test_silver_transactions_are_written_once(spark, lake, busy_dir):
    with stage_metrics(spark) as stages:
        published = silver.publish(
            Warehouse.open(spark, busy_dir, lake=lake), tables.TRANSACTIONS
        )
    assert (published.silver.count(), published.quarantine.count()) == (
        SALES,
        2 * COPIES,
    )
    assert sum(stage.outputRecords() for stage in stages) < 1.5 * SALES


def test_row_count_reconciliation_avoids_shuffling_valid_rows(spark, sales):
    published = silver.PublishedTable(
        sales.filter("row_id >= 40"), materialize(sales.filter("row_id < 1000"))
    )
    with stage_metrics(spark) as stages:
        (counts,) = silver._reconcile_row_counts(sales, published).collect()
    assert tuple(counts) == (SALES + COPIES, SALES + COPIES - 40, 1000, 1000, 960)
    assert sum(stage.shuffleWriteRecords() for stage in stages) < SALES / 10


def test_reused_transactions_are_zstd_compressed(spark, busy_dir):
    transactions = Warehouse.open(spark, busy_dir, reuse_transactions=True).transactions
    assert {path.split(".")[-2] for path in transactions.inputFiles()} == {"zstd"}


def test_ceiling_join_shuffles_only_high_volume_rows(spark, sales, busy_dir):
    with stage_metrics(spark) as stages:
        signals = constraints.compute_constraint_signals(
            sales.filter(F.col("row_id") < SALES)
        ).toPandas()
    columns = ["outlet_id", "ceiling_hitting_rate", "constraint_score"]
    assert_same_rows(
        signals[columns], run_reference_sql("constraint_detection", busy_dir)[columns]
    )
    assert sum(stage.shuffleWriteRecords() for stage in stages) < SALES / 2


def test_percentiles_with_large_account_do_not_shuffle_row_ids(spark, sales):
    shuffle_bytes = []
    for row_id in (F.col("row_id") % 1, F.xxhash64("row_id")):
        volumes = sales.select(
            row_id.alias("row_id"), "outlet_id", F.col("volume_liters").alias("volume")
        )
        with stage_metrics(spark) as stages:
            aggregate_with_percentiles(
                volumes,
                ["outlet_id"],
                {"volume": {"p90": 0.9}},
                many_groups=True,
                max_held_values=100,
            ).collect()
        shuffle_bytes.append(sum(stage.shuffleWriteBytes() for stage in stages))
    assert shuffle_bytes[1] == pytest.approx(shuffle_bytes[0], rel=0.05)
