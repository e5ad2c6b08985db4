"""Build the gold table with a star join, and compute its aggregates without materializing it."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from uncapped.functions.names import make_unique_name, named
from uncapped.operators.joins import lookup_join
from uncapped.operators.profiling import value_counts
from uncapped.operators.sales import aggregate_outlet_months, build_outlet_profiles
from uncapped.sources import tables
from uncapped.sources.tables import (
    DISTRIBUTOR_MONTH_KEYS,
    MONTH_KEYS,
    OUTLET_ATTRIBUTES,
    TRANSACTION_FIELDS,
)

GOLD_COLUMNS = (
    "row_id",
    "outlet_row_id",
    *TRANSACTION_FIELDS,
    *OUTLET_ATTRIBUTES,
    "latitude",
    "longitude",
    "seasonality_index",
    "holiday_count",
)


def count_holidays_by_month(holidays: DataFrame) -> DataFrame:
    """Count holiday rows per month. A date listed under two types counts twice."""
    month_keys = F.year("holiday_date").alias("cal_year"), F.month(
        "holiday_date"
    ).alias("cal_month")
    return holidays.groupBy(*month_keys).agg(F.count("*").alias("holiday_count"))


def with_holiday_count(
    rows: DataFrame, holidays: DataFrame, **join_options: object
) -> DataFrame:
    """Add the ``holiday_count`` for each row's month, defaulting to 0. Passes ``join_options`` to ``lookup_join``."""
    return lookup_join(
        rows, count_holidays_by_month(holidays), MONTH_KEYS, "left", **join_options
    ).fillna(0, "holiday_count")


def with_season_label(
    rows: DataFrame,
    seasonality: DataFrame,
    extra_columns: Sequence[str] = (),
    **join_options: object,
) -> DataFrame:
    """Add the ``seasonality_index`` for each row's distributor and month, or null if there is no match."""
    labels = seasonality.select(
        *DISTRIBUTOR_MONTH_KEYS, "seasonality_index", *extra_columns
    )
    return lookup_join(rows, labels, DISTRIBUTOR_MONTH_KEYS, "left", **join_options)


def build_outlet_locations(
    outlets: DataFrame, outlet_features: DataFrame, extra_columns: Sequence[str] = ()
) -> DataFrame:
    """Left join outlet master rows, identified by ``outlet_row_id``, to ``outlet_features`` (one row per outlet)."""
    master_df = outlets.select(
        F.col("row_id").alias("outlet_row_id"),
        "outlet_id",
        *OUTLET_ATTRIBUTES,
        *extra_columns,
    )
    return lookup_join(
        master_df, outlet_features, ["outlet_id"], "left", spread_by=["outlet_row_id"]
    )


def master_features(
    transactions: DataFrame,
    outlets: DataFrame,
    outlet_features: DataFrame,
    seasonality: DataFrame,
    holidays: DataFrame,
    reserved_names: Sequence[str] = (),
) -> DataFrame:
    """Build the gold table by joining transactions to outlets, season labels, holidays and ``outlet_features``.

    Transactions with no outlet master row are dropped; those with conflicting master rows appear once per match.
    ``outlet_features`` holds coordinates and any other outlet-level columns. It is joined to the master rows first, so
    transactions are joined on outlet only once. Extra columns from transactions, outlets and seasonality come last,
    prefixed with their source table name if they collide with another column or with ``reserved_names``.
    """
    columns = [
        *GOLD_COLUMNS,
        *outlet_features.drop("outlet_id", "latitude", "longitude").columns,
    ]
    output_names = {}

    def alias_extra_columns(rows: DataFrame, table: str) -> tuple[DataFrame, list[str]]:
        """Give extra columns temporary aliases and record their output names. Return the DataFrame and aliases."""
        aliases = {
            f"_{table}_{index}": name
            for index, name in enumerate(tables.get_extra_columns(rows, table))
        }
        for alias, name in aliases.items():
            output_names[alias] = make_unique_name(
                name, [*columns, *reserved_names, *output_names.values()], f"{table}_"
            )
        aliased_columns = [named(name).alias(alias) for alias, name in aliases.items()]
        return rows.select(*tables.get_core_columns(table), *aliased_columns), list(
            aliases
        )

    fact_df, _ = alias_extra_columns(transactions, tables.TRANSACTIONS)
    outlets, outlet_extras = alias_extra_columns(outlets, tables.OUTLETS)
    join_options = {"spread_by": ["row_id"], "key_source": fact_df}
    joined_df = lookup_join(
        fact_df,
        build_outlet_locations(outlets, outlet_features, outlet_extras),
        ["outlet_id"],
        **join_options,
    )
    labelled_df = with_season_label(
        joined_df, *alias_extra_columns(seasonality, tables.SEASONALITY), **join_options
    )
    enriched_df = with_holiday_count(labelled_df, holidays, **join_options)
    return enriched_df.select(
        *columns, *[F.col(alias).alias(name) for alias, name in output_names.items()]
    )


def count_season_labels(
    supply: DataFrame, outlets: DataFrame, seasonality: DataFrame
) -> DataFrame:
    """Count gold rows per season label, in descending order of frequency."""
    joined_df = supply.join(build_outlet_profiles(outlets), "outlet_id")
    gold_counts = joined_df.groupBy(*DISTRIBUTOR_MONTH_KEYS).agg(
        F.sum(F.col("n_rows") * F.col("n_master_rows")).alias("rows")
    )
    return value_counts(
        gold_counts.join(seasonality, list(DISTRIBUTOR_MONTH_KEYS)),
        "seasonality_index",
        weight="rows",
    )


def build_labelled_months(supply: DataFrame, seasonality: DataFrame) -> DataFrame:
    """Aggregate totals per outlet and month, taking the first non-null season label in transaction order."""
    labelled_df = with_season_label(
        supply, seasonality, spread_by=["outlet_id"]
    ).repartition("outlet_id")
    labelled_row_id = F.when(
        F.col("seasonality_index").isNotNull(), F.col("first_row_id")
    )
    return aggregate_outlet_months(
        labelled_df,
        F.min_by("seasonality_index", labelled_row_id).alias("seasonality_index"),
    )


def reconcile_outlet_join(supply: DataFrame, outlets: DataFrame) -> DataFrame:
    """Reconcile monthly row counts and volumes across the outlet join: gold = silver - dropped + added."""
    match_count = F.coalesce("n_master_rows", F.lit(0))
    multipliers = {
        "silver": F.lit(1),
        "dropped": (match_count == 0).cast("int"),
        "added": F.greatest(match_count - 1, F.lit(0)),
        "gold": match_count,
    }
    totals = [
        F.sum(F.when(multiplier > 0, multiplier * F.col(column)).otherwise(0)).alias(
            f"{stage}_{unit}"
        )
        for stage, multiplier in multipliers.items()
        for unit, column in (("rows", "n_rows"), ("liters", "volume_liters"))
    ]
    return (
        supply.join(build_outlet_profiles(outlets), "outlet_id", "left")
        .groupBy(*MONTH_KEYS)
        .agg(*totals)
    )
