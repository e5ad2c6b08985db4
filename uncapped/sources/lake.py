"""The output data lake: Parquet layers, quarantine tables and reports under one root."""

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from uncapped.functions.names import make_unique_name, named
from uncapped.sources import files
from uncapped.sources.csv_files import write_csv
from uncapped.sources.scratch import new_scratch_path

BRONZE = "bronze"
SILVER = "silver"
GOLD = "gold"
QUARANTINE = "quarantine"
REPORTS = "reports"
MODELS = "models"

FAILURE_REASON_COLUMN = "_failure_reason"
SOURCE_DATASET_COLUMN = "_source_dataset"
COMPRESSION_CODEC = "zstd"

_VERSION, _SCHEMA = "_version", "_schema.json"


def tag_dataset(rejected_df: DataFrame, dataset: str) -> DataFrame:
    """Tag rejected rows with their source dataset."""
    return rejected_df.withColumn(SOURCE_DATASET_COLUMN, F.lit(dataset))


class Lake:
    """Tables and reports stored at ``<root>/<layer>/<name>``. Each write overwrites any previous output."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = str(root).rstrip("/") if root else new_scratch_path(spark, "lake")

    def path(self, layer: str, name: str) -> str:
        """Return the directory of a table or report."""
        return f"{self.root}/{layer}/{name}"

    def has(self, layer: str, name: str) -> bool:
        """Return whether a table was fully written, based on its ``_SUCCESS`` marker."""
        return files.exists(self.spark, f"{self.path(layer, name)}/_SUCCESS")

    def version(self, layer: str, name: str) -> str | None:
        """Return the version of a table's inputs, or None if it was not recorded or the write did not finish."""
        return files.read_marker(self.spark, f"{self.path(layer, name)}/{_VERSION}")

    def read(self, layer: str, name: str) -> DataFrame:
        """Read a stored table."""
        path = self.path(layer, name)
        schema_json = files.read_marker(self.spark, f"{path}/{_SCHEMA}")
        if schema_json is None:
            return self.spark.read.parquet(path)
        schema = StructType.fromJson(json.loads(schema_json))
        return (
            self.spark.read.schema(schema)
            .parquet(path)
            .select(*map(named, schema.names))
        )

    def write(
        self,
        rows: DataFrame,
        layer: str,
        name: str,
        version: str | None = None,
        partition_by: str | None = None,
    ) -> DataFrame:
        """Write a table as zstd-compressed Parquet and return a scan of the written data.

        The ``version`` marker is written last, inside the table directory, so overwriting the table removes it.
        """
        path = self.path(layer, name)
        _overwrite(rows, path, partition_by)
        if partition_by:
            # Save the schema: data files omit the partition column, and an empty table has no data files.
            files.write_marker(self.spark, f"{path}/{_SCHEMA}", rows.schema.json())
        if version:
            files.write_marker(self.spark, f"{path}/{_VERSION}", version)
        return (
            self.read(layer, name)
            if partition_by
            else self.spark.read.schema(rows.schema).parquet(path)
        )

    def quarantine(
        self, rejected_df: DataFrame, dataset: str, name: str | None = None
    ) -> DataFrame:
        """Write rejected rows to ``quarantine/<dataset>/reason=<reason>``, partitioned by failure reason.

        All partitions are overwritten together, so a reason that no longer occurs leaves no stale rows. A second
        check of the same dataset should pass its own directory ``name``. Returns a scan of all partitions.
        """
        path = self.path(QUARANTINE, name or dataset)
        reason_col = make_unique_name("reason", rejected_df.columns, "failure_")
        tagged_df = tag_dataset(rejected_df, dataset).withColumn(
            reason_col, F.col(FAILURE_REASON_COLUMN)
        )
        _overwrite(tagged_df, path, reason_col)
        return self.spark.read.schema(tagged_df.schema).parquet(path).drop(reason_col)

    def export_csv(self, rows: DataFrame, name: str) -> None:
        """Write a report as CSV with headers. Sort order is preserved across part files read in filename order."""
        write_csv(rows, self.path(REPORTS, name))

    def export_json(self, df: DataFrame, name: str) -> DataFrame:
        """Write one JSON record per row, with structs as nested objects, and return a scan of the written data."""
        path = self.path(REPORTS, name)
        df.write.json(path, mode="overwrite", ignoreNullFields=False)
        return self.spark.read.schema(df.schema).json(path, mode="FAILFAST")


def _overwrite(rows: DataFrame, path: str, partition_by: str | None) -> None:
    writer = rows.write.option("partitionOverwriteMode", "static")
    writer.parquet(
        path, mode="overwrite", partitionBy=partition_by, compression=COMPRESSION_CODEC
    )
