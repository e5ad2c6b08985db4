"""Estimate each outlet's uncensored monthly ceiling and seasonally adjusted potential from monthly sales."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from uncapped.functions.labels import season_multiplier, size_ordinal
from uncapped.functions.missing import is_number
from uncapped.functions.numeric import (
    points_if,
    round_half_even,
    sample_std,
    fraction_where,
)
from uncapped.operators.joins import lookup_join
from uncapped.operators.percentiles import (
    compute_exact_percentile,
    aggregate_with_percentiles,
)
from uncapped.sources.scratch import materialize
from uncapped.sources.tables import OUTLET_ATTRIBUTES

COHORT_KEYS = ("outlet_type", "outlet_size")
COHORT_CEILING_FRACTION = 0.9
TARGET_CAP_FRACTION = 0.99
FORECAST_YEAR, FORECAST_MONTH = 2026, 1


@dataclass(frozen=True)
class CensoringThresholds:
    """Thresholds for the censoring signals in monthly totals: low variation, repeated values and round numbers."""

    cv_below: float = 0.15
    repeats_above: float = 0.5
    round_above: float = 0.7
    round_unit: float = 10
    signals_needed: int = 2


def compute_censoring_signals(
    outlet_months: DataFrame, thresholds: CensoringThresholds = CensoringThresholds()
) -> DataFrame:
    """Aggregate the monthly rollup per outlet: attributes, maximum volume, three signals and ``is_censored``."""
    volume = F.col("volume_liters")
    signals = outlet_months.groupBy("outlet_id", *OUTLET_ATTRIBUTES).agg(
        F.max(volume).alias("historical_max_volume"),
        F.count("*").alias("n_months"),
        F.when(F.avg(volume) > 0, sample_std(volume) / F.avg(volume))
        .otherwise(0.0)
        .alias("cv"),
        (1 - F.size(F.collect_set(volume)) / F.count("*")).alias("repeat_r"),
        fraction_where(volume % thresholds.round_unit == 0).alias("round_r"),
    )
    signal_count = (
        points_if(F.col("cv") < thresholds.cv_below)
        + points_if(F.col("repeat_r") > thresholds.repeats_above)
        + points_if(F.col("round_r") > thresholds.round_above)
    )
    return signals.withColumn("is_censored", signal_count >= thresholds.signals_needed)


def compute_cohort_ceilings(outlet_months: DataFrame) -> DataFrame:
    """Compute the 90th percentile of monthly volume per outlet type and size, including censored outlets."""
    percentile_spec = {"volume_liters": {"cohort_p90": COHORT_CEILING_FRACTION}}
    return aggregate_with_percentiles(
        outlet_months,
        COHORT_KEYS,
        percentile_spec,
        F.count("*").alias("n_outlet_months"),
    )


def outlet_targets(
    censoring_signals: DataFrame, cohort_ceilings: DataFrame, coordinates: DataFrame
) -> DataFrame:
    """Compute each outlet's target: its maximum monthly volume or, if censored, its cohort ceiling, even if lower.

    Targets are capped at their own 99th percentile, so that a few huge accounts do not dominate a model's loss.
    """
    with_ceiling = lookup_join(
        censoring_signals,
        cohort_ceilings.select(*COHORT_KEYS, "cohort_p90"),
        COHORT_KEYS,
        spread_by=["outlet_id"],
    )
    with_coordinates = with_ceiling.join(
        coordinates.select("outlet_id", "latitude", "longitude"), "outlet_id"
    )
    target = F.when(F.col("is_censored"), F.col("cohort_p90")).otherwise(
        F.col("historical_max_volume")
    )
    raw_targets = materialize(
        with_coordinates.select(
            "outlet_id",
            *COHORT_KEYS,
            size_ordinal(F.col("outlet_size")).alias("outlet_size_ord"),
            "cooler_count",
            "latitude",
            "longitude",
            "historical_max_volume",
            "is_censored",
            "cohort_p90",
            target.alias("target"),
        )
    )
    cap = compute_exact_percentile(raw_targets, "target", TARGET_CAP_FRACTION)
    return raw_targets.withColumn("target", F.least("target", F.lit(cap)))


def get_latest_season_labels(
    seasonality: DataFrame, month: int = FORECAST_MONTH
) -> DataFrame:
    """Return each distributor's latest seasonality label for a calendar month, with its year as ``season_year``."""
    month_labels = seasonality.filter(F.col("cal_month") == month)
    return month_labels.groupBy("distributor_id").agg(
        F.max("cal_year").alias("season_year"),
        F.max_by("seasonality_index", "cal_year").alias("seasonality_index"),
    )


def with_season_multiplier(
    outlets: DataFrame,
    distributors: DataFrame,
    seasonality: DataFrame,
    month: int = FORECAST_MONTH,
) -> DataFrame:
    """Add each outlet's distributor, that distributor's latest label for ``month``, and its ``season_mult``."""
    with_distributor = outlets.join(distributors, "outlet_id", "left")
    labels = get_latest_season_labels(seasonality, month)
    with_label = lookup_join(
        with_distributor, labels, ["distributor_id"], "left", spread_by=["outlet_id"]
    )
    return with_label.withColumn(
        "season_mult", season_multiplier(F.col("seasonality_index"))
    )


def get_latest_predictions(predictions: DataFrame, model_name: str) -> DataFrame:
    """Return a model's latest valid ``prediction`` for each outlet."""
    valid_predictions = predictions.filter(
        (F.col("model_name") == model_name) & is_number("y_pred")
    )
    return valid_predictions.groupBy("outlet_id").agg(
        F.max_by("y_pred", "row_id").alias("prediction")
    )


def with_potential(predictions: DataFrame) -> DataFrame:
    """Add ``potential_liters``: the prediction times the season multiplier, but never below the target or 0.

    ``maximum_monthly_liters`` is the same value rounded to two decimals. Both are null if the prediction is null.
    """
    clamped = F.greatest(
        F.col("prediction") * F.col("season_mult"), "target", F.lit(0.0)
    )
    potential = F.when(F.col("prediction").isNotNull(), clamped)
    rounded = round_half_even(potential, 2)
    return predictions.withColumns(
        {"potential_liters": potential, "maximum_monthly_liters": rounded}
    )


def compute_hidden_demand(targets: DataFrame, distributors: DataFrame) -> DataFrame:
    """Sum the litres by which each outlet's target exceeds its historical maximum, per distributor and outlet type."""
    hidden_demand = F.greatest(
        F.col("target") - F.col("historical_max_volume"), F.lit(0.0)
    )
    return (
        targets.join(distributors, "outlet_id")
        .groupBy("distributor_id", "outlet_type")
        .agg(
            F.count("*").alias("n_outlets"),
            F.count_if("is_censored").alias("n_censored"),
            F.sum("historical_max_volume").alias("best_month_liters"),
            F.sum("target").alias("target_liters"),
            F.round(F.sum(hidden_demand), 6).alias("hidden_liters"),
        )
    )


def compare_with_actuals(
    targets: DataFrame, actuals: DataFrame, tolerance: float = 1e-6
) -> DataFrame:
    """Compare the targets with one month's actual ``volume_liters``, per outlet type and censoring flag."""
    residual = F.col("volume_liters") - F.col("target")
    return (
        targets.join(actuals.select("outlet_id", "volume_liters"), "outlet_id")
        .groupBy("outlet_type", "is_censored")
        .agg(
            F.count("*").alias("n_outlets"),
            F.avg("target").alias("mean_target"),
            F.avg("volume_liters").alias("mean_actual"),
            F.avg(F.abs(residual)).alias("mae"),
            F.count_if(residual > tolerance).alias("n_exceeded"),
        )
    )
