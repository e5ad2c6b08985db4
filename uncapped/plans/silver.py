"""Jobs that clean the sales sources, writing valid rows to the silver layer and rejected rows to quarantine."""

from collections.abc import Collection
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from uncapped.operators import cleaning
from uncapped.operators.cleaning import CleaningRules
from uncapped.operators.joins import semi_join
from uncapped.operators.profiling import stack
from uncapped.plans.warehouse import Warehouse
from uncapped.session import run_concurrently
from uncapped.sources import tables
from uncapped.sources.lake import FAILURE_REASON_COLUMN, SOURCE_DATASET_COLUMN, Lake
from uncapped.sources.scratch import scratch_scope

# The second stage validates its foreign keys against the silver tables written by the first.
_PUBLISH_STAGES = (
    (tables.HOLIDAYS, tables.COORDINATES, tables.SEASONALITY),
    (tables.OUTLETS, tables.TRANSACTIONS),
)


class PublishedTable(NamedTuple):
    """DataFrames that read back a published silver table and its quarantined rows."""

    silver: DataFrame
    quarantine: DataFrame


def publish(warehouse: Warehouse, table: str) -> PublishedTable:
    """Write a source's quarantine before its silver table, so an up-to-date table always has a matching quarantine."""
    validation = warehouse.screening(table)
    with scratch_scope():
        # Scanning a pre-filtered table twice is cheaper than materializing another copy.
        validation = validation if validation.is_sifted else validation.materialized()
        quarantine = warehouse.catalog.lake.quarantine(validation.rejected, table)
        return PublishedTable(
            warehouse.catalog.store(table, lambda: validation.kept), quarantine
        )


def publish_silver_tables(
    warehouse: Warehouse, table_names: Collection[str] = tables.SALES_SOURCES
) -> dict[str, PublishedTable]:
    """Write the silver tables in ``table_names`` (all by default) in dependency order."""
    warehouse.catalog.record_origin()
    published = {}
    for stage in (
        [table for table in stage if table in table_names] for stage in _PUBLISH_STAGES
    ):
        write_tasks = [partial(publish, warehouse, table) for table in stage]
        published.update(zip(stage, run_concurrently(warehouse.spark, write_tasks)))
    return published


def silver_holidays(
    spark: SparkSession,
    data_dir: str,
    output_root: str | None = None,
    rules: CleaningRules | None = None,
) -> DataFrame:
    """Validate the holiday list and parse its dates. Unparseable dates are quarantined with their raw text."""
    return _publish_silver_table(spark, data_dir, output_root, tables.HOLIDAYS, rules)


def silver_coordinates(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Keep one valid location per outlet, quarantining missing, duplicate and out-of-range coordinates."""
    silver = _publish_silver_table(spark, data_dir, output_root, tables.COORDINATES)
    return silver.select("outlet_id", "row_id", "latitude", "longitude")


def silver_outlets(
    spark: SparkSession,
    data_dir: str,
    output_root: str | None = None,
    rules: CleaningRules | None = None,
) -> DataFrame:
    """Standardize outlet types and sizes, quarantining incomplete rows, duplicates and outlets without coordinates."""
    return _publish_silver_table(spark, data_dir, output_root, tables.OUTLETS, rules)


def silver_seasonality(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Keep one season label per distributor and month, quarantining duplicate and incomplete rows."""
    silver = _publish_silver_table(spark, data_dir, output_root, tables.SEASONALITY)
    return silver.select(*tables.DISTRIBUTOR_MONTH_KEYS, "row_id", "seasonality_index")


def silver_transactions(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Deduplicate the transactions and validate them against the cleaned outlets and distributors."""
    return _publish_silver_table(
        spark, data_dir, output_root, tables.TRANSACTIONS
    ).select("row_id", *tables.TRANSACTION_FIELDS)


def silver_layer_build(
    spark: SparkSession,
    data_dir: str,
    output_root: str | None = None,
    rules: CleaningRules | None = None,
) -> DataFrame:
    """Build the full silver layer and reconcile input row counts against the written output.

    The retained first occurrence of a duplicate key appears in both silver and quarantine, so for each dataset
    ``n_input = n_silver + n_quarantined - n_both``.
    """
    warehouse = Warehouse.open(
        spark, data_dir, lake=Lake(spark, output_root), rules=rules
    )
    published = publish_silver_tables(warehouse)
    return stack(
        "dataset",
        {
            table: _reconcile_row_counts(warehouse.source(table), output)
            for table, output in published.items()
        },
    )


def quarantine_rows(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Quarantine the rejected rows of all sources and return each with its failure reason, for data owners."""
    warehouse = Warehouse.open(spark, data_dir)
    lake = Lake(spark, output_root)

    def write_quarantine(table: str) -> DataFrame:
        return summarize_rejections(
            lake.quarantine(warehouse.screening(table).rejected, table)
        )

    return reduce(
        DataFrame.union,
        run_concurrently(
            spark, [partial(write_quarantine, table) for table in tables.SALES_SOURCES]
        ),
    )


def strict_outlet_labels(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Normalize the labels of every outlet row, and quarantine rows whose type or size is still unknown."""
    validation = cleaning.screen_outlet_labels(
        tables.read_table(spark, data_dir, tables.OUTLETS)
    )
    Lake(spark, output_root).quarantine(
        validation.rejected, tables.OUTLETS, name="outlet_labels"
    )
    reason = F.col(FAILURE_REASON_COLUMN).alias("failure_reason")
    return validation.verdicts.select(
        "row_id", "outlet_id", "outlet_type", "outlet_size", reason
    )


def summarize_rejections(quarantined: DataFrame) -> DataFrame:
    """Select the dataset name, row ID and failure reason from any source's quarantined rows."""
    return quarantined.select(
        F.col(SOURCE_DATASET_COLUMN).alias("source_dataset"),
        "row_id",
        F.col(FAILURE_REASON_COLUMN).alias("failure_reason"),
    )


def _publish_silver_table(
    spark: SparkSession,
    data_dir: str,
    output_root: str | None,
    table: str,
    rules: CleaningRules | None = None,
) -> DataFrame:
    warehouse = Warehouse.open(
        spark, data_dir, lake=Lake(spark, output_root), rules=rules
    )
    return publish_silver_tables(warehouse, [table])[table].silver


def _reconcile_row_counts(source: DataFrame, published: PublishedTable) -> DataFrame:
    quarantined_ids = published.quarantine.select("row_id").distinct()
    dfs_by_measure = {
        "n_input": source,
        "n_silver": published.silver,
        "n_quarantine_entries": published.quarantine,
        "n_quarantined": quarantined_ids,
        "n_both": semi_join(published.silver, published.quarantine, ["row_id"]),
    }
    stacked = stack(
        "measure", {measure: df.select() for measure, df in dfs_by_measure.items()}
    )
    return stacked.agg(
        *[
            F.count_if(F.col("measure") == measure).alias(measure)
            for measure in dfs_by_measure
        ]
    )
