"""Exploratory analysis jobs for the cleaned sales data. Each returns the data for one chart."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from uncapped.operators import exploration, profiling, sales
from uncapped.operators.places import poi_count_columns
from uncapped.operators.ranking import first_rows
from uncapped.plans.warehouse import Warehouse
from uncapped.session import run_concurrently
from uncapped.sources import tables
from uncapped.sources.lake import REPORTS, Lake
from uncapped.sources.scratch import materialize

PREVIEW_ROWS = 5


def calendar_month_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum each outlet's volume by calendar month across all years."""
    return sales.aggregate_calendar_month_volume(
        Warehouse.open(spark, data_dir).transactions
    )


def log_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a log-scale histogram of outlet volume per calendar month."""
    return exploration.histogram(_load_log_volumes(spark, data_dir), "log_volume")


def log_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a kernel density estimate of log volume to overlay on the histogram."""
    return exploration.estimate_kernel_density(
        _load_log_volumes(spark, data_dir), "log_volume"
    )


def history_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the number of distinct calendar months of history per outlet."""
    return exploration.summarize_history_coverage(
        calendar_month_volume(spark, data_dir)
    )


def seasonal_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the seasonal profile as the mean outlet-month volume for each calendar month."""
    return exploration.compute_seasonal_profile(
        sales.aggregate_outlet_months(Warehouse.open(spark, data_dir).transactions)
    )


def volume_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the outlet types by their mean, median and peak volume per calendar month."""
    return exploration.volume_by_type(
        materialize(_load_volumes_by_type(spark, data_dir))
    )


def type_mean_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 95% confidence interval for each outlet type's mean volume per calendar month."""
    return exploration.compute_mean_ci_by_type(_load_volumes_by_type(spark, data_dir))


def describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics for POI counts, transaction volumes and bill amounts."""
    warehouse = Warehouse.open(spark, data_dir)
    measures = warehouse.transactions.select("row_id", *tables.TRANSACTION_MEASURES)
    poi_stats, transaction_stats = run_concurrently(
        spark,
        [
            lambda: profiling.describe(warehouse.surroundings, poi_count_columns()),
            lambda: profiling.describe(
                materialize(measures), tables.TRANSACTION_MEASURES
            ),
        ],
    )
    return poi_stats.union(transaction_stats)


def exploration_report(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Run the full exploratory analysis on one snapshot of the silver layer and write a single metrics table.

    Also exports row previews, column types and non-null counts for the transactions and outlets.
    """
    warehouse = Warehouse.open(spark, data_dir)
    lake = Lake(spark, output_root)
    transactions = warehouse.transactions = materialize(warehouse.transactions)
    outlets = materialize(warehouse.outlets)
    outlet_months = materialize(sales.aggregate_outlet_months(transactions))
    calendar_volumes = materialize(sales.aggregate_calendar_month_volume(outlet_months))
    silver = {"transactions": transactions, "outlets": outlets}
    previews = {
        name: first_rows(df, ["row_id"], PREVIEW_ROWS) for name, df in silver.items()
    }

    def write_overview() -> None:
        column_stats = profiling.stack(
            "dataset", {name: profiling.column_info(df) for name, df in silver.items()}
        )
        lake.export_csv(
            column_stats.select(
                "dataset", "column_name", "data_kind", "n_rows", "n_present"
            ),
            "silver_columns",
        )
        for name, preview in previews.items():
            lake.export_csv(preview, f"{name}_preview")

    def write_metrics() -> DataFrame:
        row_counts = profiling.stack(
            "name",
            {name: df.agg(F.count("*").alias("n")) for name, df in silver.items()},
        )
        low_variation_count = exploration.compute_monthly_variation(outlet_months).agg(
            F.count_if("is_low_variation").alias("n")
        )
        type_means = exploration.compute_mean_ci_by_type(
            exploration.join_outlet_types(calendar_volumes, outlets)
        )
        histogram = exploration.histogram(
            exploration.compute_log_volumes(calendar_volumes), "log_volume"
        )
        sections = {
            "rows": _select_item_figures(row_counts, F.col("name"), "n"),
            "head": _select_item_figures(
                previews["transactions"], F.col("row_id"), "volume_liters"
            ),
            "histogram": _select_item_figures(histogram, F.col("bin"), "n_values"),
            "coverage": _select_item_figures(
                exploration.summarize_history_coverage(calendar_volumes),
                F.lit("mean"),
                "mean_months",
            ),
            "low_variation": _select_item_figures(
                low_variation_count, F.lit("outlets"), "n"
            ),
            "type_mean": _select_item_figures(
                type_means, F.col("outlet_type"), "mean_volume"
            ),
            "month_mean": _select_item_figures(
                exploration.compute_seasonal_profile(outlet_months),
                F.col("cal_month"),
                "mean_volume",
            ),
        }
        return lake.write(profiling.stack("section", sections), REPORTS, "exploration")

    report, _ = run_concurrently(spark, [write_metrics, write_overview])
    return report


def _select_item_figures(df: DataFrame, item: Column, value_column: str) -> DataFrame:
    return df.select(
        item.cast("string").alias("item"),
        F.col(value_column).cast("double").alias("figure"),
    )


def _load_log_volumes(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialize(
        exploration.compute_log_volumes(calendar_month_volume(spark, data_dir))
    )


def _load_volumes_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    warehouse = Warehouse.open(spark, data_dir)
    return exploration.join_outlet_types(
        sales.aggregate_calendar_month_volume(warehouse.transactions), warehouse.outlets
    )
