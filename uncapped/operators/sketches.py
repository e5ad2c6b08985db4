"""Single-pass approximate aggregates with known error, using bounded-size sketches that merge map-side."""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from uncapped.functions.missing import normalize_missing_values
from uncapped.sources.tables import DISTRIBUTOR_MONTH_KEYS

# A distinct-count sketch keeps 2^14 hashes: it is exact up to that cardinality, with a 0.8% standard error above it.
LOG2_SKETCH_SIZE = 14


def approximate_percentiles(
    df: DataFrame,
    keys: Sequence[str],
    column: str,
    fractions: Mapping[str, float],
    rank_error: float,
    *aggregates: Column,
) -> DataFrame:
    """Aggregate by ``keys``, adding approximate percentiles with a relative rank error of at most ``rank_error``."""
    # Reserve half of the error budget for merging sketches across partitions.
    estimates = F.percentile_approx(
        column, list(fractions.values()), math.ceil(2 / rank_error)
    ).alias("_estimates")
    percentile_columns = {
        name: F.col("_estimates")[index] for index, name in enumerate(fractions)
    }
    return (
        df.groupBy(*keys)
        .agg(*aggregates, estimates)
        .withColumns(percentile_columns)
        .drop("_estimates")
    )


def approximate_distinct(column: str) -> Column:
    """Return an aggregate expression that estimates the number of distinct non-null values."""
    return F.theta_sketch_estimate(F.theta_sketch_agg(column, LOG2_SKETCH_SIZE))


def estimate_monthly_reach(raw_transactions: DataFrame) -> DataFrame:
    """Return the exact row count and approximate distinct outlet and product counts per distributor and month."""
    with_complete_keys = normalize_missing_values(raw_transactions).dropna(
        subset=list(DISTRIBUTOR_MONTH_KEYS)
    )
    return with_complete_keys.groupBy(*DISTRIBUTOR_MONTH_KEYS).agg(
        F.count("*").alias("n_rows"),
        approximate_distinct("outlet_id").alias("approx_outlets"),
        approximate_distinct("sku_id").alias("approx_skus"),
    )
