"""Jobs that estimate each outlet's monthly ceiling from its history and its cohort, without a model."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from uncapped.operators import sketches, targets
from uncapped.operators.targets import COHORT_KEYS, FORECAST_MONTH, FORECAST_YEAR
from uncapped.plans.warehouse import Warehouse


def cohort_ceiling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact 90th percentile of monthly volume for each outlet type and size."""
    warehouse = Warehouse.open(spark, data_dir)
    outlet_counts = warehouse.monthly.groupBy(*COHORT_KEYS).agg(
        F.count_distinct("outlet_id").alias("n_outlets")
    )
    return warehouse.cohorts.join(outlet_counts, list(COHORT_KEYS)).select(
        *COHORT_KEYS, "n_outlet_months", "n_outlets", "cohort_p90"
    )


def approx_cohort_ceiling(
    spark: SparkSession, data_dir: str, rank_error: float = 0.005
) -> DataFrame:
    """Approximate each cohort's median and 90th percentile of monthly volume in one pass, without materialization."""
    return sketches.approximate_percentiles(
        Warehouse.open(spark, data_dir).rollup,
        COHORT_KEYS,
        "volume_liters",
        {"approx_median": 0.5, "approx_p90": targets.COHORT_CEILING_FRACTION},
        rank_error,
        F.count("*").alias("n_outlet_months"),
    )


def outlet_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each outlet's uncensored ceiling: its peak monthly volume, or its cohort's P90 if flagged as censored."""
    return Warehouse.open(spark, data_dir).targets


def forecast_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each outlet's target, latest distributor and that distributor's latest January seasonal multiplier."""
    forecast_inputs = Warehouse.open(spark, data_dir).outlook
    return forecast_inputs.select(
        "outlet_id",
        "target",
        "distributor_id",
        "season_year",
        "seasonality_index",
        "season_mult",
    )


def hidden_demand_by_distributor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the estimated monthly demand hidden by censoring, by latest distributor and outlet type."""
    warehouse = Warehouse.open(spark, data_dir)
    return targets.compute_hidden_demand(warehouse.targets, warehouse.distributors)


def target_backtest(
    spark: SparkSession, data_dir: str, year: int = FORECAST_YEAR - 1
) -> DataFrame:
    """Backtest the ceiling estimate by comparing targets built from data before ``year`` with its January sales."""
    warehouse = Warehouse.open(spark, data_dir)
    actuals = warehouse.monthly.filter(
        (F.col("cal_year") == year) & (F.col("cal_month") == FORECAST_MONTH)
    )
    history = warehouse.monthly.filter(F.col("cal_year") < year)
    backtest_targets = targets.outlet_targets(
        targets.compute_censoring_signals(history),
        targets.compute_cohort_ceilings(history),
        warehouse.coordinates,
    )
    return targets.compare_with_actuals(backtest_targets, actuals)
