"""Summary statistics for the exploratory data analysis charts."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from uncapped.functions.numeric import EPSILON, sample_std
from uncapped.operators.percentiles import QUARTILES, aggregate_with_percentiles
from uncapped.operators.ranking import with_row_number
from uncapped.sources.scratch import materialize

HISTOGRAM_BINS = 100
DENSITY_POINTS = 200
MIN_DENSITY = 1e-12
# Beyond this many bandwidths, a Gaussian kernel is below 1e-31 of its peak and is negligible in the reported density.
KERNEL_CUTOFF_BANDWIDTHS = 12
# The 97.5th percentile of the standard normal distribution.
Z_95 = 1.96


def compute_log_volumes(volumes: DataFrame) -> DataFrame:
    """Compute ``log_volume`` as ln(1 + volume), so it is defined for zero volumes."""
    return volumes.select(F.log1p("volume_liters").alias("log_volume"))


def histogram(df: DataFrame, column: str, n_bins: int = HISTOGRAM_BINS) -> DataFrame:
    """Count values in equal-width bins from the minimum to the maximum, including empty bins. Scans ``df`` twice.

    Bins include their lower edge, and the last also includes its upper edge. Constant input produces one bin, and
    empty or all-null input produces none.
    """
    low, high = df.agg(F.min(column), F.max(column)).first()
    if low is None:
        low, high, n_bins = 0.0, 0.0, 0
    elif low == high:
        n_bins = 1
    width = (high - low) / max(n_bins, 1)

    def get_bin_edge(index: Column) -> Column:
        return F.when(index >= n_bins, high).otherwise(low + index * width)

    # Floating-point division can be off by one bin near an edge, so correct the estimate against the reported edges.
    value = F.col(column)
    approx_bin = F.floor((value - low) / (width or 1.0)) + 1
    corrected_bin = (
        approx_bin
        - (value < get_bin_edge(approx_bin - 1)).cast("int")
        + (value >= get_bin_edge(approx_bin)).cast("int")
    )
    bin_number = F.least(corrected_bin, F.lit(n_bins)).cast("int").alias("bin")
    counts = (
        df.dropna(subset=column).groupBy(bin_number).agg(F.count("*").alias("n_values"))
    )

    index = F.col("id")
    all_bins = df.sparkSession.range(n_bins).select(
        (index + 1).cast("int").alias("bin"),
        get_bin_edge(index).alias("lower_edge"),
        get_bin_edge(index + 1).alias("upper_edge"),
    )
    return all_bins.join(counts, "bin", "left").fillna(0, "n_values")


def estimate_kernel_density(
    df: DataFrame, column: str, n_points: int = DENSITY_POINTS
) -> DataFrame:
    """Estimate the Gaussian kernel density on an evenly spaced grid using Scott's rule. Scans ``df`` twice.

    Each distinct value contributes only to grid points within the kernel cutoff, which covers fewer points as the data
    grows and the bandwidth shrinks. The result is empty if there are fewer than two distinct values.
    """
    count, low, high, std = df.agg(
        F.count(column), F.min(column), F.max(column), sample_std(column)
    ).first()
    if not std:
        return df.sparkSession.createDataFrame(
            [], f"grid_point int, {column} double, density double"
        )
    bandwidth = std * count ** (-1 / 5)
    step = (high - low) / (n_points - 1)
    grid_value = F.when(F.col("id") == n_points - 1, high).otherwise(
        low + F.col("id") * step
    )

    value = F.col(column)
    cutoff = KERNEL_CUTOFF_BANDWIDTHS * bandwidth
    first_index = F.greatest(F.floor((value - cutoff - low) / step), F.lit(0))
    last_index = F.least(F.ceil((value + cutoff - low) / step), F.lit(n_points - 1))
    exploded_df = (
        df.dropna(subset=column)
        .groupBy(column)
        .count()
        .withColumn("id", F.explode(F.sequence(first_index, last_index)))
    )
    offset = (grid_value - value) / bandwidth
    kernel_sums = exploded_df.groupBy("id").agg(
        F.sum(F.col("count") * F.exp(-offset * offset / 2)).alias("height")
    )

    density = F.col("height") / (count * bandwidth * math.sqrt(2 * math.pi))
    grid_df = df.sparkSession.range(n_points).join(kernel_sums, "id", "left")
    return grid_df.select(
        (F.col("id") + 1).cast("int").alias("grid_point"),
        grid_value.alias(column),
        F.when(density >= MIN_DENSITY, density).otherwise(0.0).alias("density"),
    )


def summarize_history_coverage(calendar_volumes: DataFrame) -> DataFrame:
    """Return one row of summary statistics for the number of distinct calendar months of history per outlet."""
    month_counts = calendar_volumes.groupBy("outlet_id").agg(
        F.count("*").alias("months")
    )
    stats_df = aggregate_with_percentiles(
        materialize(month_counts),
        [],
        {"months": QUARTILES},
        F.count("*").alias("n_outlets"),
        F.avg("months").alias("mean_months"),
        sample_std("months").alias("std_months"),
        F.min("months").alias("min_months"),
        F.max("months").alias("max_months"),
    )
    return stats_df.select(
        "n_outlets", "mean_months", "std_months", "min_months", *QUARTILES, "max_months"
    )


def compute_monthly_variation(
    outlet_months: DataFrame, cv_threshold: float = 0.1
) -> DataFrame:
    """Summarize each outlet's monthly totals and flag outlets with a low coefficient of variation.

    Unconstrained demand fluctuates, so very low variation suggests a credit cap.
    """
    stats_df = outlet_months.groupBy("outlet_id").agg(
        F.avg("volume_liters").alias("mean_volume"),
        sample_std("volume_liters").alias("std_volume"),
        F.min("volume_liters").alias("min_volume"),
        F.max("volume_liters").alias("max_volume"),
    )
    cv = F.col("std_volume") / (F.col("mean_volume") + EPSILON)
    return stats_df.withColumns(
        {"cv": cv, "is_low_variation": (cv < cv_threshold).eqNullSafe(True)}
    )


def compute_seasonal_profile(outlet_months: DataFrame) -> DataFrame:
    """Compute the mean outlet-month volume for each calendar month across all years."""
    return outlet_months.groupBy("cal_month").agg(
        F.count("*").alias("n_outlet_months"),
        F.avg("volume_liters").alias("mean_volume"),
    )


def join_outlet_types(calendar_volumes: DataFrame, outlets: DataFrame) -> DataFrame:
    """Add ``outlet_type`` to calendar-month volumes, producing one row per matching outlet master row."""
    return calendar_volumes.drop("n_years").join(
        outlets.select("outlet_id", "outlet_type"), "outlet_id"
    )


def volume_by_type(volumes: DataFrame) -> DataFrame:
    """Compute the mean, median and maximum volume per outlet type, ranked by descending mean."""
    stats_df = aggregate_with_percentiles(
        volumes,
        ["outlet_type"],
        {"volume_liters": {"median_volume": 0.5}},
        F.count("*").alias("n_values"),
        F.avg("volume_liters").alias("mean_volume"),
        F.max("volume_liters").alias("max_volume"),
    )
    ranked_df = with_row_number(
        materialize(stats_df), [F.desc("mean_volume"), "outlet_type"], "mean_rank"
    )
    rank = F.col("mean_rank").cast("int")
    return ranked_df.select(
        "outlet_type", "n_values", "mean_volume", "median_volume", "max_volume", rank
    )


def compute_mean_ci_by_type(volumes: DataFrame) -> DataFrame:
    """Compute the mean volume per outlet type with an approximate 95% bootstrap percentile confidence interval.

    The bootstrap mean has known variance and skewness, so the Cornish-Fisher expansion gives its percentiles in one
    pass without resampling. The skewness correction matters when one large outlet dominates a type.
    """
    volume = F.col("volume_liters")
    moments = volumes.groupBy("outlet_type").agg(
        F.count("*").alias("n_values"),
        F.avg(volume).alias("mean_volume"),
        (sample_std(volume) / F.sqrt(F.count("*"))).alias("std_error"),
        (F.skewness(volume) / F.sqrt(F.count("*"))).alias("skew"),
    )
    bootstrap_se = F.coalesce(
        F.col("std_error") * F.sqrt(1 - 1 / F.col("n_values")), F.lit(0.0)
    )
    skew_correction = (
        F.coalesce(F.nanvl("skew", F.lit(0.0)), F.lit(0.0)) * (Z_95**2 - 1) / 6
    )
    bounds = {
        name: F.col("mean_volume") + bootstrap_se * (z + skew_correction)
        for name, z in (("ci_low", -Z_95), ("ci_high", Z_95))
    }
    return moments.withColumns(bounds).drop("skew")
