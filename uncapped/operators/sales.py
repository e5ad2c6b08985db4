"""Aggregations of cleaned transactions to the grains shared by the analyses.

Transactions are only ever aggregated, which allows map-side partial aggregation. At monthly grain even the largest
account has few rows, so downstream joins and windows can partition by outlet without skew.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from uncapped.sources.tables import (
    OUTLET_ATTRIBUTES,
    OUTLET_MONTH_KEYS,
    TRANSACTION_MEASURES,
)

# Monthly volumes are rounded so that equal totals compare equal regardless of summation order.
VOLUME_DECIMALS = 6
ROLLUP_COLUMNS = (
    *OUTLET_MONTH_KEYS,
    *TRANSACTION_MEASURES,
    *OUTLET_ATTRIBUTES,
    "historical_max_volume",
)


def _sum_measures() -> list[Column]:
    return [F.sum(measure).alias(measure) for measure in TRANSACTION_MEASURES]


def aggregate_supply_months(transactions: DataFrame) -> DataFrame:
    """Aggregate sales by outlet, month and distributor, with the transaction count and row id range."""
    return transactions.groupBy(*OUTLET_MONTH_KEYS, "distributor_id").agg(
        *_sum_measures(),
        F.count("*").alias("n_rows"),
        F.min("row_id").alias("first_row_id"),
        F.max("row_id").alias("last_row_id"),
    )


def aggregate_outlet_months(sales: DataFrame, *extra_aggregates: Column) -> DataFrame:
    """Sum volume and bill value per outlet-month. Gaps are not filled and month numbers are not validated."""
    return sales.groupBy(*OUTLET_MONTH_KEYS).agg(*_sum_measures(), *extra_aggregates)


def aggregate_outlet_months_with_distributors(transactions: DataFrame) -> DataFrame:
    """Return outlet-month totals with the first and last transactions' distributors, partitioned by outlet."""
    return aggregate_outlet_months(
        aggregate_supply_months(transactions).repartition("outlet_id"),
        F.min_by("distributor_id", "first_row_id").alias("first_distributor_id"),
        F.max_by("distributor_id", "last_row_id").alias("last_distributor_id"),
    )


def aggregate_calendar_month_volume(sales: DataFrame) -> DataFrame:
    """Sum each outlet's volume per calendar month across all years, and count the contributing years."""
    return sales.groupBy("outlet_id", "cal_month").agg(
        F.sum("volume_liters").alias("volume_liters"),
        F.count_distinct("cal_year").alias("n_years"),
    )


def build_outlet_profiles(outlets: DataFrame) -> DataFrame:
    """Return one row per outlet, with the attributes of its first master row and ``n_master_rows``."""
    first_row = F.min_by(F.struct(*OUTLET_ATTRIBUTES), "row_id").alias("first")
    profiles = outlets.groupBy("outlet_id").agg(
        first_row, F.count("*").alias("n_master_rows")
    )
    return profiles.select("outlet_id", "first.*", "n_master_rows")


def join_outlet_profiles(outlet_months: DataFrame, profiles: DataFrame) -> DataFrame:
    """Join outlet attributes to the outlet-months, scaling the totals to match the gold table.

    An outlet without a master row is dropped, and one with conflicting rows is counted once per row. Multiplying the
    sums by the master row count avoids the join fan-out.
    """
    scaled_measures = {
        "volume_liters": F.round(
            F.col("volume_liters") * F.col("n_master_rows"), VOLUME_DECIMALS
        ),
        "total_bill_value": F.col("total_bill_value") * F.col("n_master_rows"),
    }
    # Use a sort-merge join: both sides scale with the outlet count, and downstream steps partition by outlet anyway.
    return (
        outlet_months.join(profiles.hint("merge"), "outlet_id")
        .withColumns(scaled_measures)
        .drop("n_master_rows")
    )


def with_historical_max_volume(outlet_months: DataFrame) -> DataFrame:
    """Add ``historical_max_volume``, the outlet's maximum monthly volume over its whole history."""
    return outlet_months.withColumn(
        "historical_max_volume",
        F.max("volume_liters").over(Window.partitionBy("outlet_id")),
    )


def monthly_rollup(transactions: DataFrame, profiles: DataFrame) -> DataFrame:
    """Return monthly totals for outlets in the master table, with their attributes and maximum monthly volume."""
    return with_historical_max_volume(
        join_outlet_profiles(aggregate_outlet_months(transactions), profiles)
    )


def get_latest_distributors(outlet_months: DataFrame) -> DataFrame:
    """Return the distributor of each outlet's latest transaction by year, month and file order.

    Expects the output of ``aggregate_outlet_months_with_distributors``.
    """
    latest_distributor = F.max_by(
        "last_distributor_id", F.struct("cal_year", "cal_month")
    )
    return outlet_months.groupBy("outlet_id").agg(
        latest_distributor.alias("distributor_id")
    )
