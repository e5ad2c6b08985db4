"""Tests for the data lake, batch tables and scratch storage."""

from collections import Counter
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest

from tests.support import (
    Stopped,
    assert_same_rows,
    read_json_report,
    collect_sorted_rows,
    settings,
    stage_metrics,
    run_reference_sql,
    write_tables,
)
from uncapped.plans import caps, gold, silver
from uncapped.sources import files, scratch, tables
from uncapped.sources.batches import BatchTable, KeyedTable
from uncapped.sources.lake import GOLD, QUARANTINE, SILVER
from uncapped.sources.progress import ProgressTracker, compute_fingerprint


def changes(spark, *rows):
    return spark.createDataFrame(
        [(key, value, value is None) for key, value in rows],
        "key int, n int, _removed boolean",
    )


def test_rerun_overwrites_silver_and_clears_stale_quarantine(
    spark, lake, odd_dir, tmp_path
):
    quarantine_dir = Path(lake.path(QUARANTINE, tables.HOLIDAYS))
    silver.silver_holidays(spark, odd_dir, lake.root)
    assert len(list(quarantine_dir.glob("reason=*"))) == 3

    holidays = [(1, "2024-01-01", "Bank"), (2, "soon", "Bank")]
    silver.silver_holidays(
        spark, write_tables(tmp_path / "next", holiday_list=holidays), lake.root
    )
    (partition_dir,) = quarantine_dir.glob("reason=*")
    rejected_df = spark.read.parquet(str(partition_dir))
    assert collect_sorted_rows(rejected_df) == [
        (2, "soon", "Bank", "holiday_date_type_mismatch", "holiday_list")
    ]
    (silver_file,) = Path(lake.path(SILVER, tables.HOLIDAYS)).glob("*.parquet")
    assert pq.read_metadata(silver_file).num_rows == 1
    assert pq.read_metadata(silver_file).row_group(0).column(0).compression == "ZSTD"


def test_constraint_detection_writes_totals_report(spark, lake, small_dir):
    stats_pdf = caps.constraint_detection(spark, small_dir, lake.root).toPandas()
    assert read_json_report(lake.root, "constraint_totals") == [
        {
            "n_suspicious": len(run_reference_sql("suspicious_outlets", small_dir)),
            "n_constrained": stats_pdf["is_constrained"].sum(),
            "n_outlets": len(stats_pdf),
        }
    ]


def test_compact_gold_table_preserves_rows_with_downcast_types(spark, lake, small_dir):
    downcast_types = collect_sorted_rows(
        gold.numeric_downcast(spark, small_dir, lake.root), "column_name", "narrow_type"
    )
    compact_df = lake.read(GOLD, "master_features_compact")
    assert set(downcast_types) <= set(compact_df.dtypes)
    columns = ["row_id", "outlet_row_id", "cal_year", "poi_school_1500m"]
    assert_same_rows(
        compact_df.select(*columns),
        run_reference_sql("master_features", small_dir)[columns],
    )


def test_append_is_idempotent_and_uncommitted_batches_are_ignored(spark, tmp_path):
    table = BatchTable(spark, str(tmp_path))
    table.append(spark.range(2), 0)
    spark.range(100).write.parquet(f"{tmp_path}/batch=1")
    assert table.read().count() == 2
    table.append(spark.range(5, 6), 1)
    table.append(spark.range(5, 6), 1)
    assert collect_sorted_rows(BatchTable(spark, str(tmp_path)).read()) == [
        (0,),
        (1,),
        (5,),
    ]


def test_compaction_reduces_input_file_count(spark, tmp_path):
    table = BatchTable(spark, str(tmp_path), compact_every=3)
    batch_ids = range(0, 20, 2)
    for batch_id in batch_ids:
        table.append(spark.range(batch_id, batch_id + 1, numPartitions=1), batch_id)
    assert collect_sorted_rows(table.read()) == list(zip(batch_ids))
    assert len(table.read().inputFiles()) == 2
    assert collect_sorted_rows(table.append(spark.range(99), 4)) == [(4,)]
    assert spark.read.parquet(str(tmp_path)).count() == len(batch_ids)


def test_interrupted_compaction_recovers_without_losing_rows_or_columns(
    spark, tmp_path, monkeypatch
):
    table = BatchTable(spark, str(tmp_path), compact_every=2)
    original_write_marker = files.write_marker

    def fail_on_merge_commit(session, path):
        if "_merge_commits" in path:
            raise Stopped
        original_write_marker(session, path)

    table.append(spark.sql("SELECT 0 AS id"), 0)
    with monkeypatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(files, "write_marker", fail_on_merge_commit)
        table.append(spark.sql("SELECT 1 AS id, 'new' AS note"), 1)
    assert collect_sorted_rows(table.read()) == [(0, None), (1, "new")]
    table.append(spark.sql("SELECT 2 AS id"), 2)
    assert collect_sorted_rows(table.read()) == [(0, None), (1, "new"), (2, None)]
    assert len(table.read().inputFiles()) == 2


@pytest.mark.parametrize("compact_every", [2, 3, 100])
def test_upsert_keeps_latest_row_per_key_for_any_compaction_interval(
    spark, tmp_path, compact_every
):
    table = KeyedTable(
        spark, str(tmp_path), ["key"], "key % 3", compact_every=compact_every
    )
    batches = [
        [(1, 10), (2, 20), (3, 30)],
        [(1, 11), (4, 40)],
        [(2, None)],
        [],
        [(1, 12), (3, None)],
        [(3, 31)],
    ]
    for batch_id, rows in enumerate(batches):
        table.upsert(changes(spark, *rows), batch_id)
    assert collect_sorted_rows(table.read()) == [(1, 12), (3, 31), (4, 40)]
    assert collect_sorted_rows(table.read(before=2)) == [
        (1, 11),
        (2, 20),
        (3, 30),
        (4, 40),
    ]
    assert collect_sorted_rows(
        table.read(matching=spark.createDataFrame([(2,), (4,)], "key int"))
    ) == [(4, 40)]
    assert collect_sorted_rows(table.changes(4)) == [(1, 12, False), (3, None, True)]
    assert (
        max(
            Counter(
                Path(file).parent.name for file in table.read().inputFiles()
            ).values()
        )
        <= compact_every
    )


def test_stage_reruns_only_after_interruption_or_input_change(spark, tmp_path):
    source_file, runs = tmp_path / "source.csv", []

    def run_stage(stage_fn):
        ProgressTracker(
            spark,
            f"{tmp_path}/progress",
            compute_fingerprint(spark, [str(source_file)], None),
        ).run("stage", stage_fn)

    def interrupt():
        raise Stopped

    source_file.write_text("a")
    with pytest.raises(Stopped):
        run_stage(interrupt)
    run_stage(lambda: runs.append("resumed"))
    run_stage(lambda: runs.append("repeated"))
    source_file.write_text("changed")
    run_stage(lambda: runs.append("changed"))
    assert runs == ["resumed", "changed"]


def test_scratch_scope_uses_checkpoint_dir_and_deletes_only_its_own_tables(spark):
    unscoped_df = scratch.materialize(spark.range(3))
    with scratch.scratch_scope():
        scoped_file = scratch.materialize(unscoped_df).inputFiles()[0]
    assert urlparse(scoped_file).path.startswith(spark.conf.get("spark.checkpoint.dir"))
    assert not files.exists(spark, scoped_file)
    assert unscoped_df.count() == 3


def test_scratch_root_requires_checkpoint_dir_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_scratch_root(cluster_session)


def test_keyed_table_read_avoids_full_shuffle_when_changes_exceed_broadcast_threshold(
    spark, tmp_path
):
    table = KeyedTable(spark, str(tmp_path), ["key"])
    table.upsert(spark.range(20_000).selectExpr("int(id) AS key", "0 AS n"), 0)
    table.upsert(changes(spark, (0, None), (1, 5)), 1)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1"}), stage_metrics(
        spark
    ) as stages:
        all_rows = table.read().collect()
        matched_rows = table.read(matching=spark.range(3).toDF("key")).collect()
    assert sorted(all_rows) == [
        (1, 5),
        *[(key, 0) for key in range(2, 20_000)],
    ] and sorted(matched_rows) == [(1, 5), (2, 0)]
    assert sum(stage.shuffleWriteRecords() for stage in stages) < 1000
