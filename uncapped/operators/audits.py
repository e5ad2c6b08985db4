"""Data quality audits of the raw sources, intended for the source owners."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from uncapped.functions.missing import normalize_missing_values
from uncapped.functions.months import is_late, received_month
from uncapped.operators.screening import ValidationChain
from uncapped.sources.lake import FAILURE_REASON_COLUMN


def find_duplicate_keys(
    df: DataFrame, keys: Sequence[str], value_columns: Sequence[str]
) -> DataFrame:
    """Return duplicate keys. ``n_versions`` is 1 for exact duplicates and higher when the values conflict."""
    grouped = normalize_missing_values(df).groupBy(*keys, *value_columns)
    versions = grouped.agg(
        F.min("row_id").alias("first"),
        F.max("row_id").alias("last"),
        F.count("*").alias("copies"),
    )
    key_stats = versions.groupBy(*keys).agg(
        F.min("first").alias("kept_row_id"),
        F.max("last").alias("last_row_id"),
        F.sum("copies").alias("n_copies"),
        F.count("*").alias("n_versions"),
    )
    return key_stats.filter(F.col("n_copies") > 1).select(
        "kept_row_id", *keys, "last_row_id", "n_copies", "n_versions"
    )


def find_orphan_keys(child: DataFrame, parent: DataFrame, join_key: str) -> DataFrame:
    """Return non-empty string keys in ``child`` missing from ``parent``, with their row count and first row ID."""
    grouped = child.filter(F.col(join_key) != "").groupBy(join_key)
    key_counts = grouped.agg(
        F.count("*").alias("n_rows"), F.min("row_id").alias("first_row_id")
    )
    orphans = key_counts.join(parent.select(join_key).distinct(), join_key, "left_anti")
    return orphans.withColumnRenamed(join_key, "key_value")


def summarize_delivery_quality(transactions: ValidationChain) -> DataFrame:
    """Count valid, duplicate, invalid and late-arriving rows per distributor and month received.

    The duplicate count is the raw count minus the deduplicated count, which avoids joining the raw rows to their
    validation results.
    """
    group_keys = F.coalesce("distributor_id", F.lit("")).alias(
        "distributor_id"
    ), received_month().alias("received_month")
    raw_counts = transactions.source.groupBy(*group_keys).agg(
        F.count("*").alias("n_rows"), F.count_if(is_late()).alias("n_late")
    )
    validation_counts = transactions.verdicts.groupBy(*group_keys).agg(
        F.count_if(F.col(FAILURE_REASON_COLUMN).isNull()).alias("n_kept"),
        F.count(FAILURE_REASON_COLUMN).alias("n_invalid"),
    )
    counts = raw_counts.join(
        validation_counts, ["distributor_id", "received_month"], "left"
    ).fillna(0, ["n_kept", "n_invalid"])
    return counts.select(
        "distributor_id",
        "received_month",
        "n_rows",
        "n_kept",
        (F.col("n_rows") - F.col("n_kept") - F.col("n_invalid")).alias("n_resent"),
        "n_invalid",
        (F.col("n_kept") / F.col("n_rows")).alias("kept_share"),
        "n_late",
    )
