"""Streaming ingestion of CSV deliveries into the bronze layer."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from uncapped.operators import deliveries
from uncapped.session import run_concurrently
from uncapped.sources.batches import BatchTable
from uncapped.sources.lake import (
    BRONZE,
    FAILURE_REASON_COLUMN,
    QUARANTINE,
    Lake,
    tag_dataset,
)
from uncapped.sources.scratch import materialize
from uncapped.sources.tables import DELIVERY_LINES
from uncapped.streaming.job import StreamJob


class DeliveryIngestionStream(StreamJob):
    """Appends successfully parsed lines to bronze and quarantines the rest, with exactly-once semantics.

    Each delivered file must arrive in a single micro-batch, because its first line is treated as the header.
    """

    name = "deliveries_live"

    def __init__(self, lake: Lake):
        super().__init__(lake)
        self.bronze = BatchTable(lake.spark, lake.path(BRONZE, self.name))
        self.quarantine = BatchTable(lake.spark, lake.path(QUARANTINE, self.name))

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        parsed_df = materialize(deliveries.parse_lines(batch_df))
        valid_df = deliveries.readable_rows(parsed_df).withColumn(
            "_ingested_at", F.current_timestamp()
        )
        rejected_df = tag_dataset(
            deliveries.unreadable_lines(parsed_df), DELIVERY_LINES
        )
        writes = [
            partial(self.bronze.append, valid_df, batch_id),
            partial(self.quarantine.append, rejected_df, batch_id),
        ]
        run_concurrently(self.lake.spark, writes)

    def receipts(self) -> DataFrame:
        """Summarize bronze and quarantine rows per source file: line counts by outcome and total litres ingested."""
        lines_df = self.bronze.read().unionByName(
            self.quarantine.read(), allowMissingColumns=True
        )
        reason = F.col(FAILURE_REASON_COLUMN)
        return lines_df.groupBy("source_file").agg(
            F.count_if(reason.isNull()).alias("n_ok"),
            F.count_if(reason == deliveries.MALFORMED).alias("n_malformed"),
            F.count_if(reason != deliveries.MALFORMED).alias("n_type_mismatch"),
            F.coalesce(F.sum("volume_liters"), F.lit(0.0)).alias("ok_liters"),
        )
