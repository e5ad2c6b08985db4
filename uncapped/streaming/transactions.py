"""Streaming transaction cleaning, with summaries updated incrementally from the valid rows."""

from collections.abc import Sequence
from functools import partial
from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from uncapped.functions.months import is_late
from uncapped.operators import cleaning, constraints
from uncapped.operators.constraints import ConstraintScoringConfig
from uncapped.operators.screening import ValidationChain
from uncapped.session import run_concurrently
from uncapped.sources.batches import (
    MONTH_BUCKET_EXPR,
    OUTLET_BUCKET_EXPR,
    TOMBSTONE_COLUMN,
    BatchTable,
    KeyedTable,
)
from uncapped.sources.lake import GOLD, QUARANTINE, SILVER, Lake, tag_dataset
from uncapped.sources.ledger import Ledger
from uncapped.sources.scratch import materialize
from uncapped.sources.tables import (
    OUTLET_MONTH_KEYS,
    TRANSACTION_KEY,
    TRANSACTION_MEASURES,
    TRANSACTIONS,
)
from uncapped.streaming.job import StreamJob
from uncapped.streaming.repeats import DuplicateTracker


class IncrementalSummary(Protocol):
    """A table derived incrementally from silver transactions. Must be attached to the stream from the first batch."""

    def update(self, valid_df: DataFrame, batch_id: int) -> None:
        """Update the summary with the rows that one micro-batch appended to silver."""


class TransactionStream(StreamJob):
    """Maintains a silver table that matches a full batch rebuild, provided micro-batches arrive in row id order.

    Deduplication keeps the first occurrence of each key, even if it then fails validation, and rejects duplicates
    however late they arrive. Batch jobs on the same lake read the valid rows as part of its silver transactions.
    """

    name = "transactions_live"

    def __init__(
        self,
        lake: Lake,
        coordinates: DataFrame,
        seasonality: DataFrame,
        summaries: Sequence[IncrementalSummary] = (),
    ):
        super().__init__(lake)
        self.coordinates = materialize(coordinates.select("outlet_id"))
        self.seasonality = materialize(seasonality.select("distributor_id"))
        self.summaries = summaries
        self.repeats = DuplicateTracker(TRANSACTION_KEY)
        self.silver = Ledger(lake).streamed
        self.quarantine = BatchTable(lake.spark, lake.path(QUARANTINE, self.name))

    def plan(self, stream_df: DataFrame) -> DataFrame:
        return self.repeats.track(stream_df)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        deduplicated, duplicates = self.repeats.split(batch_df)
        validation = cleaning.require_valid_sale(
            ValidationChain.of(deduplicated), self.coordinates, self.seasonality
        )

        def write_silver_and_summaries() -> None:
            valid_df = self.silver.append(validation.kept, batch_id)
            run_concurrently(
                self.lake.spark,
                [
                    partial(summary.update, valid_df, batch_id)
                    for summary in self.summaries
                ],
            )

        def write_quarantine() -> None:
            self.quarantine.append(
                tag_dataset(validation.rejected.unionByName(duplicates), TRANSACTIONS),
                batch_id,
            )

        run_concurrently(
            self.lake.spark, [write_silver_and_summaries, write_quarantine]
        )


class MonthlyVolumeSummary:
    """Maintains outlet-month totals. Each micro-batch is added to the stored totals, with no cutoff for late data."""

    def __init__(self, lake: Lake):
        self.totals = KeyedTable(
            lake.spark,
            lake.path(GOLD, "monthly_volume_live"),
            OUTLET_MONTH_KEYS,
            MONTH_BUCKET_EXPR,
        )

    def update(self, valid_df: DataFrame, batch_id: int) -> None:
        count_exprs = F.lit(1).cast("long").alias("n_rows"), is_late().cast(
            "long"
        ).alias("n_late_rows")
        partial_totals = valid_df.select(
            *OUTLET_MONTH_KEYS, *TRANSACTION_MEASURES, *count_exprs
        )
        if self.totals.batches(before=batch_id):
            affected_keys = valid_df.select(*OUTLET_MONTH_KEYS).distinct()
            partial_totals = partial_totals.unionByName(
                self.totals.read(matching=affected_keys, before=batch_id)
            )
        sum_exprs = [
            F.sum(column).alias(column)
            for column in partial_totals.drop(*OUTLET_MONTH_KEYS).columns
        ]
        self.totals.upsert(
            partial_totals.groupBy(*OUTLET_MONTH_KEYS).agg(*sum_exprs), batch_id
        )


class ConstraintFlagSummary:
    """Maintains each outlet's constraint score and flag, matching the batch job without rescanning history.

    Each micro-batch's volume moments are merged into the stored moments. The ceiling rate requires re-evaluating
    historical rows against a new maximum. Since the maximum never decreases, only volumes near the current maximum
    need to be stored.
    """

    def __init__(
        self,
        lake: Lake,
        config: ConstraintScoringConfig = ConstraintScoringConfig(),
        partition: str = OUTLET_BUCKET_EXPR,
    ):
        self.scoring = config
        self.flags = KeyedTable(
            lake.spark,
            lake.path(GOLD, "constraint_flags_live"),
            ["outlet_id"],
            partition,
        )
        peak_keys = ["outlet_id", "volume_liters"]
        self.peaks = KeyedTable(
            lake.spark, lake.path(SILVER, "peak_volumes_live"), peak_keys, partition
        )

    def update(self, valid_df: DataFrame, batch_id: int) -> None:
        moments = constraints.compute_volume_moments(valid_df)
        volumes = valid_df.select(*self.peaks.keys, "row_id", F.lit(1).alias("n_rows"))
        if self.flags.batches(before=batch_id):
            affected_keys = materialize(valid_df.select("outlet_id").distinct())
            moments = constraints.merge_moments(
                moments, self.flags.read(affected_keys, before=batch_id)
            )
            volumes = volumes.unionByName(
                self.peaks.read(affected_keys, before=batch_id),
                allowMissingColumns=True,
            )
        moments = materialize(moments)

        flagged = constraints.flag_near_ceiling(
            volumes, moments, ["row_id", "volume_liters"], self.scoring
        )
        is_near = F.col("is_near_ceiling")
        is_stored = F.col("row_id").isNull()
        peaks = flagged.filter(is_near | is_stored).groupBy(
            *self.peaks.keys, (~is_near).alias(TOMBSTONE_COLUMN)
        )
        self.peaks.upsert(peaks.agg(F.sum("n_rows").alias("n_rows")), batch_id)

        active_peaks = self.peaks.changes(batch_id).filter(~F.col(TOMBSTONE_COLUMN))
        near_ceiling_counts = active_peaks.groupBy("outlet_id").agg(
            F.sum("n_rows").alias("n_near_ceiling")
        )
        self.flags.upsert(
            constraints.score_outlets(moments, near_ceiling_counts, self.scoring),
            batch_id,
        )
