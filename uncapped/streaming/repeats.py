"""Stateful deduplication across micro-batches, keeping the first occurrence of each key.

Streaming ``dropDuplicates`` keeps an arbitrary row within a batch and silently drops the rest. Here the state store
holds only a row count per key. A key appeared in an earlier batch if its running count exceeds its count in the current
batch; otherwise the row with the lowest row id is the first occurrence. Only the few duplicated keys need this check.
"""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from uncapped.functions.missing import normalize_missing_values
from uncapped.operators.joins import lookup_join, split_by_possible_match
from uncapped.operators.screening import DUPLICATE_REASON
from uncapped.sources.lake import FAILURE_REASON_COLUMN
from uncapped.sources.scratch import materialize
from uncapped.sources.tables import ROW_ID

_KEY, _COUNT = "_key", "_rows_so_far"


class DuplicateTracker:
    """Detects duplicates on ``keys`` using null-safe equality. Rows missing a ``required`` value pass through."""

    def __init__(self, keys: Sequence[str], required: Sequence[str] = ()):
        self.keys = list(keys)
        self.required = list(required)

    def track(self, stream_df: DataFrame) -> DataFrame:
        """Return the normalized input rows, plus one running-count row per duplicated key."""
        rows = normalize_missing_values(stream_df)
        key_counts = (
            rows.filter(self._takes_part())
            .groupBy(*self.keys)
            .agg(F.count("*").alias(_COUNT))
        )
        return rows.unionByName(
            key_counts.filter(F.col(_COUNT) > 1), allowMissingColumns=True
        )

    def split(self, batch_df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split a micro-batch of ``track`` output into deduplicated rows and rejected duplicates."""
        columns = batch_df.drop(_COUNT).columns
        key = F.struct(*self.keys)
        rows = batch_df.filter(F.col(_COUNT).isNull()).select(
            *columns, F.when(self._takes_part(), key).alias(_KEY)
        )
        duplicate_keys = batch_df.filter(F.col(_COUNT).isNotNull()).select(
            key.alias(_KEY), _COUNT
        )
        rows, unmatched = split_by_possible_match(rows, duplicate_keys, [_KEY])
        matched = lookup_join(rows, duplicate_keys, [_KEY], spread_by=[ROW_ID])
        key_stats = matched.groupBy(_KEY).agg(
            (F.max(_COUNT) > F.count("*")).alias("_seen_before"),
            F.min(ROW_ID).alias("_first_in_batch"),
        )
        joined = lookup_join(
            rows, materialize(key_stats), [_KEY], "left", spread_by=[ROW_ID]
        )
        is_duplicate = (
            F.col("_seen_before") | (F.col(ROW_ID) > F.col("_first_in_batch"))
        ).eqNullSafe(True)
        duplicates = joined.filter(is_duplicate).select(
            *columns, F.lit(DUPLICATE_REASON).alias(FAILURE_REASON_COLUMN)
        )
        return (
            joined.filter(~is_duplicate)
            .select(*columns)
            .union(unmatched.select(*columns)),
            duplicates,
        )

    def _takes_part(self) -> Column:
        return reduce(
            and_, [F.col(column).isNotNull() for column in self.required], F.lit(True)
        )
