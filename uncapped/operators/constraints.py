"""Detect signals of supply or credit constraints in each outlet's transactions.

Statistics use transaction rows rather than monthly totals: ``n_months`` and ``zero_month_rate`` count rows.
"""

import sys
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from uncapped.functions.numeric import EPSILON, points_if, sample_std, fraction_where
from uncapped.functions.records import make_struct, aggregate_to_rows
from uncapped.operators.joins import lookup_join, split_by_possible_match
from uncapped.operators.percentiles import aggregate_with_percentiles
from uncapped.sources.scratch import materialize

# One threshold between each pair of consecutive scores possible with the default points.
SWEEP_SCORE_THRESHOLDS = (0.0, 0.25, 0.3, 0.4, 0.6, 0.675, 0.8)
# Log-scale bucket width. Narrower buckets prune more rows before the ceiling join but need a larger membership filter.
VOLUME_BAND_WIDTH = 0.125

STATISTICS_COLUMNS = (
    "outlet_id",
    "mean_vol",
    "max_vol",
    "min_vol",
    "std_vol",
    "n_months",
    "p90_vol",
    "p10_vol",
    "cv",
    "utilization",
    "ceiling_hitting_rate",
    "zero_month_rate",
    "constraint_score",
    "is_constrained",
)


@dataclass(frozen=True)
class ConstraintScoringConfig:
    """Thresholds and points for each signal. With the defaults, any two signals flag an outlet."""

    near_ceiling: float = 0.95
    cv_below: float = 0.15
    cv_points: float = 0.3
    ceiling_rate_above: float = 0.4
    ceiling_points: float = 0.4
    zero_rate_below: float = 0.3
    zero_points: float = 0.25
    constrained_above: float = 0.4
    suspicious_rate_above: float = 0.3

    def score(self) -> Column:
        """Return the total points of all triggered signals."""
        return (
            points_if(F.col("cv") < self.cv_below, self.cv_points)
            + points_if(
                F.col("ceiling_hitting_rate") > self.ceiling_rate_above,
                self.ceiling_points,
            )
            + points_if(
                F.col("zero_month_rate") < self.zero_rate_below, self.zero_points
            )
        )

    def is_suspicious(self) -> Column:
        """Return whether an outlet's rate of near-maximum sales exceeds the watchlist threshold."""
        return F.col("ceiling_hitting_rate") > self.suspicious_rate_above


def compute_volume_moments(transactions: DataFrame) -> DataFrame:
    """Compute the count, mean, max, min, sample standard deviation and zero count of volumes per outlet."""
    volume = F.col("volume_liters")
    return transactions.groupBy("outlet_id").agg(
        F.count("*").alias("n_months"),
        F.avg(volume).alias("mean_vol"),
        F.max(volume).alias("max_vol"),
        F.min(volume).alias("min_vol"),
        sample_std(volume).alias("std_vol"),
        F.count_if(volume == 0).alias("n_zero"),
    )


def merge_moments(new_df: DataFrame, old_df: DataFrame) -> DataFrame:
    """Merge new and existing volume moments for the outlets in ``new_df`` (Chan et al., 1979)."""

    def get_column_pair(name: str) -> tuple[Column, Column]:
        return F.col(f"new.{name}"), F.coalesce(F.col(f"old.{name}"), F.lit(0))

    (n_new, n_old), (mean_new, mean_old) = get_column_pair("n_months"), get_column_pair(
        "mean_vol"
    )
    count, delta = n_new + n_old, mean_old - mean_new
    within_sum_sq = sum(
        F.coalesce(std * std * (n - 1), F.lit(0.0))
        for std, n in zip(get_column_pair("std_vol"), (n_new, n_old))
    )
    total_sum_sq = within_sum_sq + delta * delta * n_new * n_old / count
    max_vol = F.greatest("new.max_vol", "old.max_vol")
    min_vol = F.least("new.min_vol", "old.min_vol")
    std = F.when(max_vol == min_vol, 0.0).otherwise(
        F.sqrt(F.try_divide(total_sum_sq, count - 1))
    )
    joined_df = new_df.alias("new").join(old_df.alias("old"), "outlet_id", "left")
    return joined_df.select(
        "outlet_id",
        count.alias("n_months"),
        (mean_new + delta * n_old / count).alias("mean_vol"),
        max_vol.alias("max_vol"),
        min_vol.alias("min_vol"),
        F.when(count > 1, std).alias("std_vol"),
        sum(get_column_pair("n_zero")).alias("n_zero"),
    )


def flag_near_ceiling(
    df: DataFrame,
    moments: DataFrame,
    salt_columns: Sequence[str],
    config: ConstraintScoringConfig = ConstraintScoringConfig(),
    counted_in: str | None = None,
) -> DataFrame:
    """Add ``is_near_ceiling``, keeping only rows whose outlet is in ``moments``.

    Uses a join because a window would move all rows of a large outlet into one partition. ``salt_columns`` and
    ``counted_in`` are passed to ``lookup_join`` as ``spread_by`` and ``counted_in``.
    """
    count_columns = [counted_in] if counted_in else []
    ceilings = moments.select("outlet_id", "max_vol", *count_columns)
    joined_df = lookup_join(
        df, ceilings, ["outlet_id"], spread_by=salt_columns, counted_in=counted_in
    ).drop(*count_columns)
    return joined_df.withColumn(
        "is_near_ceiling",
        F.col("volume_liters") >= config.near_ceiling * F.col("max_vol"),
    )


def score_outlets(
    moments: DataFrame,
    near_ceiling_counts: DataFrame,
    config: ConstraintScoringConfig = ConstraintScoringConfig(),
) -> DataFrame:
    """Derive signals, ``constraint_score`` and ``is_constrained`` from each outlet's moments and ``n_near_ceiling``."""
    ratios = {
        "cv": F.try_divide("std_vol", "mean_vol"),
        "utilization": F.col("mean_vol") / (F.col("max_vol") + EPSILON),
        "ceiling_hitting_rate": F.col("n_near_ceiling") / F.col("n_months"),
        "zero_month_rate": F.col("n_zero") / F.col("n_months"),
    }
    scored_df = (
        moments.join(near_ceiling_counts, "outlet_id")
        .withColumns(ratios)
        .withColumn("constraint_score", config.score())
    )
    return scored_df.withColumn(
        "is_constrained", F.col("constraint_score") > config.constrained_above
    )


def compute_constraint_signals(
    transactions: DataFrame, config: ConstraintScoringConfig = ConstraintScoringConfig()
) -> DataFrame:
    """Score each outlet from its full transaction history. Scans ``transactions`` twice."""
    moments = materialize(compute_volume_moments(transactions))
    candidates = _prefilter_near_ceiling(transactions, moments, config)
    near_ceiling_df = flag_near_ceiling(
        candidates, moments, ["row_id"], config, counted_in="n_months"
    ).filter("is_near_ceiling")
    return score_outlets(
        moments,
        near_ceiling_df.groupBy("outlet_id").agg(F.count("*").alias("n_near_ceiling")),
        config,
    )


def _prefilter_near_ceiling(
    transactions: DataFrame, moments: DataFrame, config: ConstraintScoringConfig
) -> DataFrame:
    """Drop most rows in volume buckets below their outlet's near-ceiling range, without a shuffle."""

    def bucketize(volume: Column) -> Column:
        clamped = F.least(F.greatest(volume, F.lit(0.0)), F.lit(sys.float_info.max))
        return F.floor(F.log1p(clamped) / VOLUME_BAND_WIDTH)

    ceiling_buckets = F.sequence(
        bucketize(config.near_ceiling * F.col("max_vol")), bucketize(F.col("max_vol"))
    )
    candidate_keys = moments.select(
        "outlet_id", F.explode(ceiling_buckets).alias("_band")
    )
    bucketed_df = transactions.select(
        "row_id",
        "outlet_id",
        "volume_liters",
        bucketize(F.col("volume_liters")).alias("_band"),
    )
    return split_by_possible_match(bucketed_df, candidate_keys, ["outlet_id", "_band"])[
        0
    ].drop("_band")


def volume_spread(transactions: DataFrame) -> DataFrame:
    """Compute the exact 10th and 90th percentiles of each outlet's transaction volumes."""
    volumes = transactions.select("row_id", "outlet_id", "volume_liters")
    return aggregate_with_percentiles(
        volumes,
        ["outlet_id"],
        {"volume_liters": {"p90_vol": 0.9, "p10_vol": 0.1}},
        many_groups=True,
    )


def build_outlet_statistics(signals: DataFrame, percentiles: DataFrame) -> DataFrame:
    """Join constraint signals and volume percentiles into the outlet statistics table."""
    return signals.join(percentiles, "outlet_id").select(*STATISTICS_COLUMNS)


def get_suspicious_outlets(
    signals: DataFrame, config: ConstraintScoringConfig = ConstraintScoringConfig()
) -> DataFrame:
    """Return the suspicious outlets, with their total count as ``n_suspicious`` on every row."""
    suspicious_df = signals.filter(config.is_suspicious())
    return suspicious_df.select(
        "outlet_id",
        "max_vol",
        F.col("n_months").alias("n_rows"),
        "n_near_ceiling",
        "ceiling_hitting_rate",
        suspicious_df.agg(F.count("*")).scalar().alias("n_suspicious"),
    )


def count_flagged_outlets(
    signals: DataFrame, config: ConstraintScoringConfig = ConstraintScoringConfig()
) -> DataFrame:
    """Return a single row with the suspicious, constrained and total outlet counts."""
    return signals.agg(
        F.count_if(config.is_suspicious()).alias("n_suspicious"),
        F.count_if("is_constrained").alias("n_constrained"),
        F.count("*").alias("n_outlets"),
    )


def sweep_score_thresholds(
    signals: DataFrame, thresholds: Sequence[float] = SWEEP_SCORE_THRESHOLDS
) -> DataFrame:
    """Count the outlets scoring above each threshold and compute their share of all outlets and of total volume."""
    liters = F.col("mean_vol") * F.col("n_months")

    def build_threshold_metrics(threshold: float) -> Column:
        is_flagged = F.col("constraint_score") > threshold
        return make_struct(
            threshold=threshold,
            n_constrained=F.count_if(is_flagged),
            outlet_share=fraction_where(is_flagged),
            liters_share=F.try_divide(
                F.sum(F.when(is_flagged, liters).otherwise(0.0)), F.sum(liters)
            ),
        )

    return aggregate_to_rows(signals, map(build_threshold_metrics, thresholds))


def count_flag_combinations(
    censoring: DataFrame, signals: DataFrame, variation: DataFrame
) -> DataFrame:
    """Count outlets for each combination of the censoring, constraint and low-variation flags."""
    flags_df = (
        censoring.select("outlet_id", "is_censored")
        .join(
            signals.select("outlet_id", "is_constrained", "constraint_score"),
            "outlet_id",
        )
        .join(variation.select("outlet_id", "is_low_variation"), "outlet_id")
    )
    flag_columns = ("is_censored", "is_constrained", "is_low_variation")
    combinations = materialize(
        flags_df.groupBy(*flag_columns).agg(
            F.count("*").alias("n_outlets"),
            F.avg("constraint_score").alias("mean_constraint_score"),
        )
    )
    share = F.col("n_outlets") / combinations.agg(F.sum("n_outlets")).scalar()
    return combinations.select(
        *flag_columns, "n_outlets", share.alias("outlet_share"), "mean_constraint_score"
    )
