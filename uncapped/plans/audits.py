"""Audit jobs that report data-quality issues in the raw sources and the effects of cleaning and joining them."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from uncapped.functions.months import parse_iso_date
from uncapped.operators import audits, enrichment, profiling, sales, sketches
from uncapped.operators.screening import ValidationChain
from uncapped.plans.silver import summarize_rejections
from uncapped.plans.warehouse import Warehouse
from uncapped.sources import tables
from uncapped.sources.lake import tag_dataset
from uncapped.sources.tables import read_table

# Foreign keys between the sources, as (child table, parent table, join key).
FOREIGN_KEYS = (
    (tables.TRANSACTIONS, tables.COORDINATES, "outlet_id"),
    (tables.TRANSACTIONS, tables.OUTLETS, "outlet_id"),
    (tables.OUTLETS, tables.COORDINATES, "outlet_id"),
    (tables.TRANSACTIONS, tables.SEASONALITY, "distributor_id"),
)


def rule_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every null, range, coordinate and date rule that each raw row violates, not just the first."""

    def validate_completeness(table: str) -> ValidationChain:
        return ValidationChain.of(read_table(spark, data_dir, table)).require_complete()

    transaction_chain = (
        validate_completeness(tables.TRANSACTIONS)
        .require_range("volume_liters", 0)
        .require_range("total_bill_value", 0)
    )
    holiday_date = parse_iso_date(F.col("holiday_date"))
    chains = {
        tables.TRANSACTIONS: transaction_chain,
        tables.COORDINATES: validate_completeness(
            tables.COORDINATES
        ).require_position(),
        tables.HOLIDAYS: validate_completeness(tables.HOLIDAYS).require_convertible(
            "holiday_date", holiday_date
        ),
    }
    violation_dfs = [
        summarize_rejections(tag_dataset(chain.violations, table))
        for table, chain in chains.items()
    ]
    return reduce(DataFrame.union, violation_dfs)


def duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate transaction keys, distinguishing exact duplicates from restatements."""
    transactions = read_table(spark, data_dir, tables.TRANSACTIONS)
    return audits.find_duplicate_keys(
        transactions, tables.TRANSACTION_KEY, tables.TRANSACTION_MEASURES
    )


def orphan_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the outlet and distributor ids that appear in a raw child table but not in its parent table."""

    def find_orphans(child_table: str, parent_table: str, column: str) -> DataFrame:
        orphans = audits.find_orphan_keys(
            read_table(spark, data_dir, child_table),
            read_table(spark, data_dir, parent_table),
            column,
        )
        return orphans.select(
            F.lit(child_table).alias("child_table"),
            F.lit(parent_table).alias("parent_table"),
            "*",
        )

    return reduce(
        DataFrame.union, [find_orphans(*foreign_key) for foreign_key in FOREIGN_KEYS]
    )


def table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the raw sales sources: the type, completeness and exact cardinality of every column."""
    profiles = {
        table: profiling.profile(read_table(spark, data_dir, table))
        for table in tables.SALES_SOURCES
    }
    return profiling.stack("dataset", profiles)


def approx_monthly_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how many outlets and products each distributor reports per month, as a quick completeness check."""
    return sketches.estimate_monthly_reach(
        read_table(spark, data_dir, tables.TRANSACTIONS)
    )


def distributor_data_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each distributor's monthly deliveries by how many rows were valid, duplicated, invalid or late."""
    return audits.summarize_delivery_quality(
        Warehouse.open(spark, data_dir).screening(tables.TRANSACTIONS)
    )


def gold_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile, per month, the rows and litres that the outlet join drops or duplicates in the gold table."""
    warehouse = Warehouse.open(spark, data_dir)
    return enrichment.reconcile_outlet_join(
        sales.aggregate_supply_months(warehouse.transactions), warehouse.outlets
    )
