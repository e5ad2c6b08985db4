"""Jobs that build the gold table and the enriched monthly panel."""

from pyspark.sql import DataFrame, SparkSession

from uncapped.operators import enrichment, profiling, sales
from uncapped.operators.joins import lookup_join
from uncapped.operators.places import poi_count_columns
from uncapped.operators.targets import COHORT_KEYS
from uncapped.plans.warehouse import Warehouse
from uncapped.session import run_concurrently
from uncapped.sources.lake import COMPRESSION_CODEC, GOLD, Lake
from uncapped.sources.scratch import materialize
from uncapped.sources.tables import MONTH_KEYS, TRANSACTION_MEASURES

# Gold columns that can be downcast to a smaller integer or floating-point type.
DOWNCAST_INTEGER_COLUMNS = (*MONTH_KEYS, *poi_count_columns())
DOWNCAST_FLOAT_COLUMNS = (
    *TRANSACTION_MEASURES,
    "cooler_count",
    "latitude",
    "longitude",
)


def outlet_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every cleaned outlet row with its coordinates for plotting on a map."""
    warehouse = Warehouse.open(spark, data_dir)
    return enrichment.build_outlet_locations(warehouse.outlets, warehouse.positions)


def master_features(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Build the gold table: cleaned transactions with outlet, location, seasonality, holiday and POI features."""
    gold = Warehouse.open(
        spark, data_dir, reuse_transactions=True, lake=Lake(spark, output_root)
    ).store("gold")
    return gold.select(*enrichment.GOLD_COLUMNS, *poi_count_columns())


def numeric_downcast(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Write a copy of the gold table downcast to the narrowest numeric types that fit, and return those types."""
    gold = materialize(
        Warehouse.open(spark, data_dir, reuse_transactions=True).gold,
        codec=COMPRESSION_CODEC,
    )
    types = materialize(
        profiling.narrowest_types(
            gold, DOWNCAST_INTEGER_COLUMNS, DOWNCAST_FLOAT_COLUMNS
        )
    )
    Lake(spark, output_root).write(
        profiling.downcast(gold, types), GOLD, "master_features_compact"
    )
    return types


def holiday_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count holidays per month, omitting months with none."""
    return enrichment.count_holidays_by_month(Warehouse.open(spark, data_dir).holidays)


def season_label_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count occurrences of each season label in the gold table, which also reveals inconsistent spellings."""
    warehouse = Warehouse.open(spark, data_dir)
    supply_months = sales.aggregate_supply_months(warehouse.transactions)
    return enrichment.count_season_labels(
        supply_months, warehouse.outlets, warehouse.seasonality
    )


def monthly_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the cleaned transactions by outlet and month, and add each outlet's peak monthly volume."""
    return Warehouse.open(spark, data_dir).rollup


def monthly_enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the outlet-month panel with seasonality, holidays, POI counts, censoring flag and cohort ceiling.

    The attributes are joined to the monthly aggregates, so the much larger gold table is not needed.
    """
    warehouse = Warehouse.open(spark, data_dir)

    def build_monthly_with_ceilings() -> DataFrame:
        labelled_months = enrichment.build_labelled_months(
            sales.aggregate_supply_months(warehouse.transactions), warehouse.seasonality
        )
        warehouse.monthly = materialize(
            sales.join_outlet_profiles(labelled_months, warehouse.profiles)
        )
        return lookup_join(
            warehouse.monthly, warehouse.cohorts, COHORT_KEYS, spread_by=["outlet_id"]
        )

    outlet_months, location_features = run_concurrently(
        spark, [build_monthly_with_ceilings, lambda: warehouse.surroundings]
    )
    months_with_holidays = enrichment.with_holiday_count(
        outlet_months, warehouse.holidays, spread_by=["outlet_id"]
    )
    censoring_flags = warehouse.censoring.select(
        "outlet_id", "historical_max_volume", "is_censored"
    )
    panel = months_with_holidays.join(location_features, "outlet_id").join(
        censoring_flags, "outlet_id"
    )
    feature_columns = [
        "latitude",
        "longitude",
        "seasonality_index",
        "holiday_count",
        *poi_count_columns(),
    ]
    return panel.select(
        *sales.ROLLUP_COLUMNS, *feature_columns, "is_censored", "cohort_p90"
    )
