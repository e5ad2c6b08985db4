"""Track completed pipeline stages so that an interrupted run can resume."""

import hashlib
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from uncapped.sources import files
from uncapped.sources.scratch import scratch_scope


def compute_fingerprint(
    spark: SparkSession, paths: Sequence[str], settings: object
) -> str:
    """Return a digest of the settings and the path, size and modification time of every file under ``paths``."""
    files_df = spark.read.format("binaryFile").load(
        list(paths), recursiveFileLookup=True
    )
    hashes_df = files_df.select(
        F.xxhash64("path", "length", "modificationTime").alias("hash")
    ).distinct()
    return hashlib.sha256(
        repr((hashes_df.agg(F.bit_xor("hash")).first()[0], settings)).encode()
    ).hexdigest()


class ProgressTracker:
    """Tracks completion with one marker file per stage, holding the fingerprint of the inputs it processed."""

    def __init__(self, spark: SparkSession, folder: str, input_fingerprint: str):
        self.spark = spark
        self.folder = folder
        self.inputs = input_fingerprint

    def run(self, stage: str, stage_fn: Callable[[], object]) -> None:
        """Run a stage unless it already completed for the same inputs. Its scratch tables are deleted when it ends."""
        marker_path = f"{self.folder}/{stage}"
        if files.read_marker(self.spark, marker_path) != self.inputs:
            files.write_marker(self.spark, marker_path, "started")
            with scratch_scope():
                stage_fn()
            files.write_marker(self.spark, marker_path, self.inputs)
