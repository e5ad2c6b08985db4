"""Exact, linearly interpolated percentiles for groups of any size.

Spark's ``percentile`` buffers all distinct values of a group in one task, which is only safe for small groups. For
large groups, the target ranks are first bracketed using histograms, which Spark aggregates map-side. Values outside
the brackets are then clamped to a bracket boundary. This preserves the target order statistics while leaving few
distinct values for ``percentile`` to buffer.
"""

import json
import math
from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from uncapped.operators.joins import lookup_join
from uncapped.session import run_concurrently
from uncapped.sources.scratch import materialize

# Maximum number of values a task buffers per group and percentile.
MAX_BUFFERED_VALUES = 100_000
HISTOGRAM_BINS = 2048
# Used when every task processes every group: more bins would make the histograms nearly as large as the input.
SHARED_HISTOGRAM_BINS = 128
QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}


def aggregate_with_percentiles(
    rows: DataFrame,
    keys: Sequence[str],
    percentiles: Mapping[str, Mapping[str, float]],
    *aggregates: Column,
    weight: str | None = None,
    many_groups: bool = False,
    n_rows: float = math.inf,
    max_held_values: int = MAX_BUFFERED_VALUES,
) -> DataFrame:
    """Compute ``rows.groupBy(*keys).agg(*aggregates)`` with exact percentiles added.

    ``percentiles`` maps a column to its outputs, as in ``{"volume": {"median": 0.5, "p90": 0.9}}``. Null and NaN
    values are ignored. ``weight`` optionally names a column of positive integer frequency weights. With
    ``many_groups``, rows are first repartitioned to co-locate each small group, which is cheaper than shuffling a
    partial aggregate for every few rows. ``rows`` is scanned more than once, so it should be materialized or cheap to
    recompute. Pass ``n_rows``, if known, to skip large-group detection on small inputs.
    """
    # A struct makes the join key null-safe, and its constant field also provides a key for global aggregations.
    group_key = F.struct(*keys, F.lit(0).alias("_all"))
    values = {
        f"_{column}": F.nanvl(F.col(column).cast("double"), F.lit(None))
        for column in percentiles
    }
    fractions = {
        f"_{column}": list(map(float, spec.values()))
        for column, spec in percentiles.items()
    }
    prepared_df = rows.withColumns(
        {
            "_group": group_key,
            "_weight": F.col(weight) if weight else F.lit(1),
            **values,
        }
    )

    ranges = [
        F.struct(F.min(value).alias("_low"), F.max(value).alias("_high")).alias(value)
        for value in values
    ]
    group_stats = prepared_df.groupBy("_group").agg(
        F.count("*").alias("_held"), *ranges
    )
    large_groups = group_stats.filter(F.col("_held") > max_held_values)
    clamped_df = prepared_df.withColumn("_is_large", F.lit(False))
    if n_rows > max_held_values and not large_groups.isEmpty():
        find_column_brackets = partial(
            _find_brackets,
            prepared_df,
            materialize(large_groups),
            rows.columns,
            max_held_values,
        )
        column_brackets = run_concurrently(
            rows.sparkSession,
            [
                partial(find_column_brackets, value, fractions[value])
                for value in values
            ],
        )
        for value, brackets in zip(values, column_brackets):
            clamped_df = _clamp_to_brackets(
                clamped_df, value, fractions[value], rows.columns, brackets
            )
    if many_groups:
        # Compute the salt as a separate column so that the columns it hashes need not be shuffled.
        salted_df = clamped_df.withColumn(
            "_slice", F.when(F.col("_is_large"), F.xxhash64(*rows.columns))
        )
        clamped_df = salted_df.repartition(*keys, "_slice")

    percentile_aggs = [
        F.percentile(value, fractions[value], F.col("_weight")).alias(value)
        for value in values
    ]
    output_cols = {
        name: F.col(f"_{column}")[position]
        for column, spec in percentiles.items()
        for position, name in enumerate(spec)
    }
    return (
        clamped_df.groupBy(*keys)
        .agg(*aggregates, *percentile_aggs)
        .withColumns(output_cols)
        .drop(*values)
    )


def compute_exact_percentile(
    rows: DataFrame, column: str, fraction: float
) -> float | None:
    """Return an exact percentile of an entire column, or None if it has no values."""
    return aggregate_with_percentiles(rows, [], {column: {"value": fraction}}).first()[
        "value"
    ]


def compute_percentiles_by_group_index(
    rows: DataFrame,
    group_col: str,
    value_col: str,
    fraction: float,
    weight: str,
    n_rows: float = math.inf,
    max_held_values: int = MAX_BUFFERED_VALUES,
) -> dict[int, float]:
    """Compute the same result as ``aggregate_with_percentiles`` for a few zero-indexed groups without nulls or NaNs.

    Brackets are inlined as literals, so nothing is materialized or joined, and only the values inside them are
    shuffled. This suits repeated calls from iterative algorithms.
    """
    value = F.col("_value")
    low = F.col("_low")
    high = F.col("_high")
    typed_df = rows.select(
        F.col(group_col).cast("int"), F.col(value_col).cast("double"), weight
    )
    prepared_df = typed_df.toDF("_group", "_value", "_weight")

    def with_bounds(brackets: list[Row]) -> DataFrame:
        bounds = {index: (lower, upper) for index, lower, upper, _ in brackets}
        bounds_json = json.dumps(
            [bounds.get(index) for index in range(max(bounds, default=0) + 1)]
        )
        row_bounds = F.from_json(F.lit(bounds_json), "array<array<double>>")[
            F.col("_group")
        ]
        return prepared_df.withColumns(
            {
                "_low": row_bounds[0],
                "_high": row_bounds[1],
                "_fraction": F.lit(float(fraction)),
            }
        )

    clamped_df = prepared_df
    if n_rows > max_held_values:
        brackets = (
            prepared_df.groupBy("_group")
            .agg(F.min(value), F.max(value), F.count("*"))
            .collect()
        )
        while True:
            brackets = (
                _narrow_brackets(with_bounds(brackets), value, SHARED_HISTOGRAM_BINS)
                .drop("_fraction")
                .collect()
            )
            if all(bracket["_held"] <= max_held_values for bracket in brackets):
                break
        clamped_df = with_bounds(brackets).withColumn(
            "_value", F.least(F.greatest(value, low), high)
        )
    return dict(
        clamped_df.groupBy("_group")
        .agg(F.percentile(value, float(fraction), F.col("_weight")))
        .collect()
    )


def _find_brackets(
    rows: DataFrame,
    large: DataFrame,
    spread_by: list[str],
    max_held_values: int,
    value: str,
    fractions: list[float],
) -> DataFrame:
    """For each large group and fraction, find a ``[low, high]`` range of few values covering both target ranks."""
    brackets = large.select(
        "_group",
        f"{value}.*",
        F.explode(F.lit(sorted(set(fractions)))).alias("_fraction"),
    )
    while True:
        bracketed_df = lookup_join(
            rows.filter(F.col(value).isNotNull()),
            brackets,
            ["_group"],
            spread_by=spread_by,
        )
        brackets = materialize(_narrow_brackets(bracketed_df, F.col(value)))
        if brackets.filter(F.col("_held") > max_held_values).isEmpty():
            return brackets


def _narrow_brackets(
    bracketed_df: DataFrame, value: Column, n_bins: int = HISTOGRAM_BINS
) -> DataFrame:
    """Narrow each bracket to the histogram bin that contains its target ranks."""
    low, high = F.col("_low"), F.col("_high")
    # Each bound gets its own bin, so the bracket narrows even if a bound is infinite or has many ties.
    inner_bin = F.floor(F.try_divide(value / 2 - low / 2, high / 2 - low / 2) * n_bins)
    bin_number = (
        F.when(value < low, -2)
        .when(value == low, -1)
        .when(value > high, n_bins + 2)
        .when(value == high, n_bins + 1)
        .otherwise(F.coalesce(inner_bin, F.lit(0)))
    )
    bins = bracketed_df.groupBy("_group", "_fraction", bin_number.alias("bin")).agg(
        F.sum("_weight").alias("weight"),
        F.count("*").alias("n_values"),
        F.min(value).alias("least"),
        F.max(value).alias("greatest"),
    )
    histogram_window = Window.partitionBy("_group", "_fraction")
    rank = F.col("_fraction") * (F.sum("weight").over(histogram_window) - 1)
    cum_weight = F.sum("weight").over(histogram_window.orderBy("bin"))
    flagged_bins = bins.withColumn(
        "holds_rank",
        (cum_weight > F.floor(rank)) & (cum_weight - F.col("weight") <= F.ceil(rank)),
    )
    # If the ranks fall in different bins, they are the max of one bin and the min of the next, with nothing between.
    is_single_bin = F.count("*") == 1
    return (
        flagged_bins.filter("holds_rank")
        .groupBy("_group", "_fraction")
        .agg(
            F.when(is_single_bin, F.min("least"))
            .otherwise(F.min("greatest"))
            .alias("_low"),
            F.when(is_single_bin, F.max("greatest"))
            .otherwise(F.max("least"))
            .alias("_high"),
            F.when(
                is_single_bin & (F.min("least") < F.max("greatest")), F.sum("n_values")
            )
            .otherwise(0)
            .alias("_held"),
        )
    )


def _clamp_to_brackets(
    rows: DataFrame,
    value: str,
    fractions: list[float],
    spread_by: list[str],
    brackets: DataFrame,
) -> DataFrame:
    """Clamp values outside their group's brackets to a bracket boundary, preserving sort order."""
    low_cols = [f"_low_{position}" for position in range(len(fractions))]
    high_cols = [f"_high_{position}" for position in range(len(fractions))]
    group_bounds = brackets.groupBy("_group").agg(
        *[
            F.max(F.when(F.col("_fraction") == p, F.col("_low"))).alias(low)
            for p, low in zip(fractions, low_cols)
        ],
        *[
            F.max(F.when(F.col("_fraction") == p, F.col("_high"))).alias(high)
            for p, high in zip(fractions, high_cols)
        ],
        F.min("_low").alias("_floor"),
    )
    candidates = [
        F.when(F.col(value) >= F.col(low), F.least(value, high))
        for low, high in zip(low_cols, high_cols)
    ]
    clamped_value = F.when(
        F.col(value).isNotNull(), F.coalesce(F.greatest("_floor", *candidates), value)
    )
    joined_df = lookup_join(rows, group_bounds, ["_group"], "left", spread_by=spread_by)
    is_large = F.col("_is_large") | F.col("_floor").isNotNull()
    return joined_df.withColumns({value: clamped_value, "_is_large": is_large}).drop(
        "_floor", *low_cols, *high_cols
    )
