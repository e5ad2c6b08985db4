"""Jobs that find outlets whose sales look capped, and benchmark them against their peers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from uncapped.operators import constraints, exploration, peers, sales, sketches, targets
from uncapped.plans.warehouse import Warehouse
from uncapped.session import run_concurrently
from uncapped.sources.lake import Lake
from uncapped.sources.scratch import materialize


def censoring_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag outlets whose monthly totals show at least two of: low variation, repeated values and round numbers."""
    signals = targets.compute_censoring_signals(Warehouse.open(spark, data_dir).rollup)
    return signals.select(
        "outlet_id", "n_months", "cv", "repeat_r", "round_r", "is_censored"
    )


def low_variation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify outlets with low variation in monthly volume, an early indicator of a credit cap."""
    return exploration.compute_monthly_variation(
        sales.aggregate_outlet_months(Warehouse.open(spark, data_dir).transactions)
    )


def constraint_detection(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Score every outlet's transactions for signs of a cap, save the statistics and report the flagged outlet count."""
    lake = Lake(spark, output_root)
    statistics = Warehouse.open(
        spark, data_dir, reuse_transactions=True, lake=lake
    ).store("statistics")
    lake.export_json(constraints.count_flagged_outlets(statistics), "constraint_totals")
    return statistics


def constraint_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show how many outlets and litres each score threshold would flag, to tune the threshold."""
    return constraints.sweep_score_thresholds(
        Warehouse.open(spark, data_dir, reuse_transactions=True).signals
    )


def suspicious_outlets(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the outlets that often sell close to their own maximum, as a watch list for possible caps."""
    return constraints.get_suspicious_outlets(
        Warehouse.open(spark, data_dir, reuse_transactions=True).signals
    )


def approx_outlet_percentiles(
    spark: SparkSession, data_dir: str, rank_error: float = 0.01
) -> DataFrame:
    """Estimate each outlet's p10 and p90 transaction volume in a single pass, regardless of account size."""
    percentiles = sketches.approximate_percentiles(
        Warehouse.open(spark, data_dir).transactions,
        ["outlet_id"],
        "volume_liters",
        {"approx_p10": 0.1, "approx_p90": 0.9},
        rank_error,
        F.count("*").alias("n_rows"),
        F.min("volume_liters").alias("min_vol"),
        F.max("volume_liters").alias("max_vol"),
    )
    return percentiles.select(
        "outlet_id", "n_rows", "min_vol", "approx_p10", "approx_p90", "max_vol"
    )


def flag_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the three methods of detecting capped outlets: censoring, constraint score and low variation."""
    warehouse = Warehouse.open(spark, data_dir, reuse_transactions=True)
    outlet_months, constraint_signals = run_concurrently(
        spark,
        [
            lambda: materialize(sales.aggregate_outlet_months(warehouse.transactions)),
            lambda: warehouse.signals,
        ],
    )
    censoring_signals = targets.compute_censoring_signals(
        sales.join_outlet_profiles(outlet_months, warehouse.profiles)
    )
    return constraints.count_flag_combinations(
        censoring_signals,
        constraint_signals,
        exploration.compute_monthly_variation(outlet_months),
    )


def peer_ceiling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute peer ceilings from the unconstrained outlets of each type and distributor."""
    return Warehouse.open(spark, data_dir, reuse_transactions=True).peer_ceilings


def gold_with_peers(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Write the gold table enriched with outlet statistics and peer ceilings, and return the benchmark columns."""
    warehouse = Warehouse.open(
        spark, data_dir, reuse_transactions=True, lake=Lake(spark, output_root)
    )
    gold = warehouse.store("gold_with_peers")
    transaction_columns = ("row_id", "outlet_row_id", "outlet_id", "volume_liters")
    return gold.select(
        *transaction_columns,
        "max_vol",
        "constraint_score",
        "is_constrained",
        "peer_group",
        *peers.CEILING_COLUMNS
    )


def peer_headroom(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the constrained outlets by the gap between their largest transaction and their peer ceiling."""
    warehouse = Warehouse.open(spark, data_dir, reuse_transactions=True)
    return peers.compute_headroom(
        *warehouse.together("profiles", "distributors", "flags", "peer_ceilings")
    )
