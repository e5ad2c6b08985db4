"""Streaming aggregation of monthly model error metrics from scored pairs."""

from pyspark.sql import DataFrame

from uncapped.operators import metrics
from uncapped.sources.batches import KeyedTable
from uncapped.sources.lake import GOLD, Lake
from uncapped.sources.tables import MONTH_KEYS
from uncapped.streaming.job import StreamJob


class ErrorMonitor(StreamJob):
    """Maintains monthly bias, error and coverage per model. Pairs may arrive out of order or arbitrarily late."""

    name = "model_errors_live"

    def __init__(self, lake: Lake):
        super().__init__(lake)
        self.errors = KeyedTable(
            lake.spark, lake.path(GOLD, self.name), [metrics.MODEL_COLUMN, *MONTH_KEYS]
        )

    def plan(self, stream_df: DataFrame) -> DataFrame:
        return metrics.compute_monthly_errors(stream_df)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        self.errors.upsert(batch_df, batch_id)
