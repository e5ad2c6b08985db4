"""The current view of a lake's silver transactions, shared by all jobs.

It combines the cleaned history with rows accepted since by streaming, and applies delivered corrections to both.
The three are merged on read, so a correction writes only its own rows, becomes visible atomically, and survives a
rebuild of the history.
"""

from functools import partial

from pyspark.sql import DataFrame

from uncapped.operators.joins import anti_join
from uncapped.sources import files
from uncapped.sources.batches import MONTH_BUCKET_EXPR, BatchTable, KeyedTable
from uncapped.sources.lake import SILVER, Lake
from uncapped.sources.tables import TRANSACTION_KEY

# Lineage stored with each correction: whether it inserted a new key, and the source line it came from.
CORRECTION_LINEAGE_COLUMNS = ("change_kind", "line_id")


class Ledger:
    """The incrementally updated tables behind the current transactions view."""

    def __init__(self, lake: Lake):
        self.spark = lake.spark
        make_keyed_table = partial(
            KeyedTable, lake.spark, keys=TRANSACTION_KEY, partition=MONTH_BUCKET_EXPR
        )
        self.refreshed = make_keyed_table(lake.path(SILVER, "transactions_incremental"))
        self.streamed = BatchTable(lake.spark, lake.path(SILVER, "transactions_live"))
        self.corrections = make_keyed_table(
            lake.path(SILVER, "transaction_corrections")
        )

    def state(self) -> tuple[int, int]:
        """Return the next streaming and correction batch IDs. The pair changes on every commit to either table."""
        return self.streamed.next_batch(), self.corrections.next_batch()

    def vouch_for_refresh(self, version: str) -> None:
        """Mark the incremental history as in sync with the given ``version`` of the cleaned history."""
        files.write_marker(
            self.spark,
            f"{self.refreshed.path}/_version",
            f"{version}/{self.refreshed.next_batch()}",
        )

    def refresh_version(self) -> str | None:
        """Return the recorded version of the incremental history, or None if it is missing or stale."""
        version, _, next_batch_id = (
            files.read_marker(self.spark, f"{self.refreshed.path}/_version") or ""
        ).partition("/")
        return (
            version
            if version and next_batch_id == str(self.refreshed.next_batch())
            else None
        )

    def current(self, history_df: DataFrame) -> DataFrame:
        """Return the current transactions. History takes precedence over streamed rows with the same key."""
        df, join_keys = history_df, list(TRANSACTION_KEY)
        if self.streamed.batches():
            df = df.unionByName(
                self.streamed.read().join(history_df, join_keys, "left_anti"),
                allowMissingColumns=True,
            )
        if self.corrections.batches():
            corrections_df = self.corrections.read().drop(*CORRECTION_LINEAGE_COLUMNS)
            df = anti_join(df, corrections_df, join_keys).unionByName(
                corrections_df, allowMissingColumns=True
            )
        return df
