"""Parquet tables with atomic, idempotent batch writes for fault-tolerant jobs.

Each batch is written to a ``batch=<batch_id>`` directory and then committed by creating an empty marker file.
Readers therefore see all of a batch or none of it, and replays of a committed batch are skipped.
Each table supports only one writer at a time.
"""

import json
import uuid
from collections.abc import Sequence
from itertools import groupby
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from uncapped.operators.joins import anti_join, semi_join
from uncapped.sources import files
from uncapped.sources.lake import COMPRESSION_CODEC

# Flags a row in a keyed table as a tombstone for a deleted key.
TOMBSTONE_COLUMN = "_removed"

# SQL partition expressions over a keyed table's key columns. Each yields a bounded number of partitions for any input.
MONTH_BUCKET_EXPR = "pmod(cal_year * 12L + cal_month, 1200)"
OUTLET_BUCKET_EXPR = "pmod(xxhash64(outlet_id), 32)"

_BATCH, _PART = "_batch", "_part"
_LAYOUT_FILE = "_layout.json"


class BatchLog:
    """Commit log that tracks a table's batches."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def batches(self, before: int | None = None) -> list[int]:
        """Return the sorted IDs of committed batches, optionally only those ``before`` a given batch ID."""
        names = [
            entry.name
            for entry in files.list_folder(self.spark, f"{self.path}/_commits")
        ]
        return sorted(
            batch_id
            for batch_id in map(int, filter(str.isdigit, names))
            if before is None or batch_id < before
        )

    def next_batch(self) -> int:
        """Return the ID following the last committed batch, or 0 if there is none."""
        return max(self.batches(), default=-1) + 1

    def _folder(self, batch_id: int) -> str:
        return f"{self.path}/batch={batch_id}"

    def _commit(self, batch_id: int) -> None:
        files.write_marker(self.spark, f"{self.path}/_commits/{batch_id}")

    def _require(self, batch_ids: Sequence[int]) -> Sequence[int]:
        if not batch_ids:
            raise FileNotFoundError(f"No batch has been committed to {self.path}.")
        return batch_ids


class _Segment(NamedTuple):
    """Consecutive batches stored in a single directory."""

    numbers: list[int]
    folder: str


class BatchTable(BatchLog):
    """An append-only table with tiered compaction.

    Every ``compact_every`` segments of the same tier are compacted into one, starting from single batches. Read and
    write amplification both grow logarithmically with the number of batches. Each compaction has its own commit
    marker, and the segments it replaces are retained for in-flight readers and replayed batches.
    """

    def __init__(self, spark: SparkSession, path: str, compact_every: int = 16):
        if compact_every < 2:
            raise ValueError("A merge takes at least two batches.")
        super().__init__(spark, path)
        self.compact_every = compact_every

    def append(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Commit ``df`` as a batch, unless it is already committed, and return a scan of the stored batch."""
        if batch_id >= self.next_batch():
            df.write.parquet(
                self._folder(batch_id), mode="overwrite", compression=COMPRESSION_CODEC
            )
            self._commit(batch_id)
            while segments := self._due_for_merging():
                self._merge(segments)
        return self.spark.read.schema(df.schema).parquet(self._folder(batch_id))

    def read(self) -> DataFrame:
        """Read all committed batches."""
        return self._scan(self._runs())

    def _scan(self, segments: Sequence[_Segment]) -> DataFrame:
        return self.spark.read.parquet(
            *(segment.folder for segment in segments), mergeSchema=True
        )

    def _runs(self) -> list[_Segment]:
        """Return the segments covering all committed batches, preferring the largest compacted ones."""
        largest_by_first_id = {}
        for entry in files.list_folder(self.spark, f"{self.path}/_merge_commits"):
            first_id, last_id = map(int, entry.name.split("-")[:2])
            compaction = last_id, f"{self.path}/_merged/{entry.name}"
            largest_by_first_id[first_id] = max(
                compaction, largest_by_first_id.get(first_id, compaction)
            )
        segments, last_id = [], -1
        for batch_id in self._require(self.batches()):
            if batch_id > last_id:
                last_id, segment_path = largest_by_first_id.get(
                    batch_id, (batch_id, self._folder(batch_id))
                )
                segments.append(_Segment([], segment_path))
            segments[-1].numbers.append(batch_id)
        return segments

    def _due_for_merging(self) -> list[_Segment]:
        """Return the oldest full group of same-tier segments, if any, so that interrupted compactions are retried."""
        tiers = (
            list(segments)
            for _, segments in groupby(
                self._runs(), lambda segment: len(segment.numbers)
            )
        )
        return next(
            (
                tier[: self.compact_every]
                for tier in tiers
                if len(tier) >= self.compact_every
            ),
            [],
        )

    def _merge(self, segments: Sequence[_Segment]) -> None:
        name = f"{segments[0].numbers[0]}-{segments[-1].numbers[-1]}-{uuid.uuid4().hex}"
        self._scan(segments).hint("rebalance").write.parquet(
            f"{self.path}/_merged/{name}", compression=COMPRESSION_CODEC
        )
        files.write_marker(self.spark, f"{self.path}/_merge_commits/{name}")


class KeyedTable(BatchLog):
    """A merge-on-read table with one row per key, where each batch stores only changed rows. Keys must not be null.

    Reads return the latest row for each key. Rows are partitioned by the ``partition`` expression, and each batch
    records which batches make up each partition. Lookups can therefore prune partitions, and a partition is compacted
    only after it has changed ``compact_every`` times. The first batch fixes the table's partitioning.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        partition: str = "0",
        compact_every: int = 16,
    ):
        super().__init__(spark, path)
        self.keys = list(keys)
        self.partition = partition
        self.compact_every = compact_every

    def upsert(self, changes_df: DataFrame, batch_id: int) -> None:
        """Upsert rows, unless the batch is already committed. A row flagged ``_removed`` deletes its key."""
        if batch_id < self.next_batch():
            return
        if TOMBSTONE_COLUMN not in changes_df.columns:
            changes_df = changes_df.withColumn(TOMBSTONE_COLUMN, F.lit(False))
        layout = (
            self._layout(batch_id)
            if self.batches()
            else {"partition": self.partition, "chains": {}}
        )
        df, chains = changes_df.withColumn(_BATCH, F.lit(batch_id)), layout["chains"]
        if parts_to_compact := [
            part for part, chain in chains.items() if len(chain) >= self.compact_every
        ]:
            df = df.unionByName(
                self._newest(layout, parts_to_compact).join(
                    changes_df, self.keys, "left_anti"
                )
            )
            chains = chains | dict.fromkeys(parts_to_compact, [])

        partitioned_df = df.withColumn(_PART, F.expr(layout["partition"])).hint(
            "rebalance", _PART
        )
        writer = partitioned_df.write.option("partitionOverwriteMode", "static")
        writer.parquet(
            self._folder(batch_id),
            mode="overwrite",
            partitionBy=_PART,
            compression=COMPRESSION_CODEC,
        )
        for entry in files.list_folder(self.spark, self._folder(batch_id)):
            if part := entry.name.partition(f"{_PART}=")[2]:
                chains[part] = [*chains.get(part, []), batch_id]
        layout |= {"chains": chains, "schema": df.schema.jsonValue()}
        files.write_marker(
            self.spark, f"{self._folder(batch_id)}/{_LAYOUT_FILE}", json.dumps(layout)
        )
        self._commit(batch_id)

    def read(
        self, matching: DataFrame | None = None, before: int | None = None
    ) -> DataFrame:
        """Read current rows, optionally semi-joined to ``matching``, whose columns must determine the partition."""
        return (
            self.latest(matching, before)
            .filter(~F.col(TOMBSTONE_COLUMN))
            .drop(TOMBSTONE_COLUMN)
        )

    def latest(
        self, matching: DataFrame | None = None, before: int | None = None
    ) -> DataFrame:
        """Like ``read``, but include tombstones and the ``_removed`` column."""
        layout = self._layout(before)
        parts = list(layout["chains"])
        if matching is not None:
            matched_parts = {
                str(part)
                for (part,) in matching.selectExpr(layout["partition"])
                .distinct()
                .collect()
            }
            parts = [part for part in parts if part in matched_parts]
        return self._newest(layout, parts, matching).drop(_BATCH)

    def changes(self, batch_id: int) -> DataFrame:
        """Return the rows inserted, updated or deleted by a batch."""
        layout = self._layout(batch_id + 1)
        batch_parts = [
            (batch_id, part)
            for part, chain in layout["chains"].items()
            if batch_id in chain
        ]
        return (
            self._scan(layout, batch_parts)
            .filter(F.col(_BATCH) == batch_id)
            .drop(_BATCH)
        )

    def _layout(self, before: int | None) -> dict:
        last_id = self._require(self.batches(before))[-1]
        return json.loads(
            files.read_marker(self.spark, f"{self._folder(last_id)}/{_LAYOUT_FILE}")
        )

    def _newest(
        self, layout: dict, parts: Sequence[str], matching: DataFrame | None = None
    ) -> DataFrame:
        """Return the latest row per key, ranking only deltas and anti-joining each partition's larger base batch."""
        chains = layout["chains"]
        base_df = self._scan(
            layout, [(chains[part][0], part) for part in parts], matching
        )
        delta_parts = [
            (batch_id, part) for part in parts for batch_id in chains[part][1:]
        ]
        if not delta_parts:
            return base_df
        changes_df = self._scan(layout, delta_parts, matching)
        recency_rank = F.row_number().over(
            Window.partitionBy(*self.keys).orderBy(F.desc(_BATCH))
        )
        latest_df = (
            changes_df.withColumn("_recency", recency_rank)
            .filter(F.col("_recency") == 1)
            .drop("_recency")
        )
        if matching is None:
            return latest_df.unionByName(anti_join(base_df, changes_df, self.keys))
        return latest_df.unionByName(
            base_df.join(changes_df.select(*self.keys), self.keys, "left_anti")
        )

    def _scan(
        self,
        layout: dict,
        batch_parts: Sequence[tuple[int, str]],
        matching: DataFrame | None = None,
    ) -> DataFrame:
        paths = [
            f"{self._folder(batch_id)}/{_PART}={part}" for batch_id, part in batch_parts
        ]
        df = self.spark.read.schema(StructType.fromJson(layout["schema"])).parquet(
            *paths
        )
        return (
            df
            if matching is None
            else semi_join(df, matching, matching.columns).to(df.schema)
        )
