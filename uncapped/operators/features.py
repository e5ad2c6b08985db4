"""Training DataFrames for the monthly models and the peer-pattern model."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from uncapped.functions.labels import peer_group, season_multiplier
from uncapped.functions.months import encode_cyclical_month, reported_month_index
from uncapped.operators.enrichment import with_holiday_count
from uncapped.operators.joins import lookup_join
from uncapped.operators.percentiles import (
    compute_exact_percentile,
    aggregate_with_percentiles,
)
from uncapped.operators.places import poi_count_columns
from uncapped.operators.ranking import with_group_rank
from uncapped.session import run_concurrently
from uncapped.sources.scratch import materialize
from uncapped.sources.tables import MONTH_KEYS, OUTLET_ATTRIBUTES, OUTLET_MONTH_KEYS

LAST_TRAINING_YEAR = 2025

# Maps each history feature to the window it averages over, in calendar months relative to the current row.
HISTORY_WINDOWS = {
    **{f"lag_{months}": (-months, -months) for months in (1, 3, 6)},
    **{f"rolling_{months}": (-months, -1) for months in (3, 6)},
}
CALENDAR_FEATURES = ("year_offset", "month_sin", "month_cos")
PEER_MONTH_PERCENTILES = {
    "peer_month_median": 0.5,
    "peer_month_p75": 0.75,
    "peer_month_p90": 0.9,
}
PEER_OVERALL_PERCENTILES = {"peer_overall_median": 0.5, "peer_overall_p90": 0.9}
PEER_FEATURES = (*PEER_MONTH_PERCENTILES, *PEER_OVERALL_PERCENTILES)
CATEGORICAL_FEATURES = ("distributor_id", "outlet_type", "outlet_size", "peer_group")

# The features of the constraint and frontier models.
MONTHLY_FEATURES = (
    *MONTH_KEYS,
    *CALENDAR_FEATURES,
    *HISTORY_WINDOWS,
    "cooler_count",
    "latitude",
    "longitude",
    "holiday_count",
    *poi_count_columns(),
    *PEER_FEATURES,
    *CATEGORICAL_FEATURES,
)

# The features of the peer-pattern model.
VOLUME_PATTERN_FEATURES = (
    "mean_vol",
    "max_vol",
    "p90_vol",
    "p10_vol",
    "cv",
    "ceiling_hitting_rate",
    "zero_month_rate",
)
PEER_PATTERN_FEATURES = (
    *VOLUME_PATTERN_FEATURES,
    *poi_count_columns(),
    "holiday_count",
    "season_mult",
)


def calendar_months(monthly: DataFrame) -> DataFrame:
    """Return outlet-months with ``cal_month`` in 1-12, with the first transaction's distributor and the peer group."""
    renamed_df = monthly.withColumnRenamed("first_distributor_id", "distributor_id")
    return renamed_df.filter(F.col("cal_month").between(1, 12)).select(
        *OUTLET_MONTH_KEYS,
        "volume_liters",
        *OUTLET_ATTRIBUTES,
        "distributor_id",
        peer_group().alias("peer_group"),
    )


def with_constraint_label(df: DataFrame, signals: DataFrame) -> DataFrame:
    """Add ``constrained_share``. The flag is set per outlet, so a month's share of transactions is always 0 or 1."""
    labels = signals.select(
        "outlet_id", F.col("is_constrained").cast("double").alias("constrained_share")
    )
    return df.join(labels, "outlet_id")


def with_history_features(df: DataFrame) -> DataFrame:
    """Add calendar, lag and rolling features. Windows span calendar months; missing months do not count as zero."""
    outlet_window = Window.partitionBy("outlet_id").orderBy("_month")
    mean_volume = F.avg("volume_liters")
    history = {
        name: mean_volume.over(outlet_window.rangeBetween(*bounds))
        for name, bounds in HISTORY_WINDOWS.items()
    }
    calendar = {
        "year_offset": F.col("cal_year") - df.agg(F.min("cal_year")).scalar(),
        **encode_cyclical_month(),
    }
    return (
        df.withColumn("_month", reported_month_index())
        .withColumns({**calendar, **history})
        .drop("_month")
    )


def compute_peer_features(df: DataFrame) -> DataFrame:
    """Compute monthly volume percentiles for each peer group, by calendar month and overall, across all years."""
    by_month, overall = run_concurrently(
        df.sparkSession,
        [
            lambda: aggregate_with_percentiles(
                df,
                ["peer_group", "cal_month"],
                {"volume_liters": PEER_MONTH_PERCENTILES},
            ),
            lambda: aggregate_with_percentiles(
                df, ["peer_group"], {"volume_liters": PEER_OVERALL_PERCENTILES}
            ),
        ],
    )
    return by_month.join(overall, "peer_group")


def with_volume_features(df: DataFrame, basis: DataFrame | None = None) -> DataFrame:
    """Add the history and peer features, imputing nulls with the global median volume.

    The peer percentiles and the median are computed from ``basis``, which defaults to ``df``.
    """
    basis = df if basis is None else basis
    peer_features, median = run_concurrently(
        df.sparkSession,
        [
            lambda: compute_peer_features(basis),
            lambda: compute_exact_percentile(basis, "volume_liters", 0.5),
        ],
    )
    joined_df = lookup_join(
        df, peer_features, ["peer_group", "cal_month"], "left", spread_by=["outlet_id"]
    )
    impute_cols = (*HISTORY_WINDOWS, *PEER_FEATURES)
    return with_history_features(joined_df).withColumns(
        {name: F.coalesce(name, F.lit(median)) for name in impute_cols}
    )


def build_monthly_training_frame(
    monthly: DataFrame,
    signals: DataFrame,
    poi_counts: DataFrame,
    holidays: DataFrame,
    last_year: int = LAST_TRAINING_YEAR,
) -> DataFrame:
    """Return all features and both labels for outlet-months up to and including ``last_year``.

    ``monthly`` is the output of ``with_volume_features``, so volume features are computed before the year filter is
    applied. Rows that still have missing values are dropped; this never happens with clean inputs.
    """
    labelled_df = with_constraint_label(
        _with_poi_and_holiday_counts(monthly, poi_counts, holidays), signals
    )
    training_df = labelled_df.filter(F.col("cal_year") <= last_year)
    return training_df.select(
        "outlet_id", *MONTHLY_FEATURES, "volume_liters", "constrained_share"
    ).dropna()


def build_next_january_frame(
    monthly: DataFrame,
    poi_counts: DataFrame,
    holidays: DataFrame,
    last_year: int = LAST_TRAINING_YEAR,
) -> DataFrame:
    """Build features for the January after ``last_year``, carrying forward each outlet's latest prior attributes."""
    history_df = monthly.filter(F.col("cal_year") <= last_year)
    latest_df = (
        history_df.groupBy("outlet_id")
        .agg(F.max_by(F.struct("*"), F.struct(*MONTH_KEYS)).alias("month"))
        .select("month.*")
    )
    january_df = latest_df.drop("volume_liters").withColumns(
        {"cal_year": F.lit(last_year + 1), "cal_month": F.lit(1)}
    )
    features_df = with_volume_features(
        history_df.unionByName(january_df, allowMissingColumns=True), basis=monthly
    )
    scoring_df = features_df.filter(F.col("cal_year") > last_year)
    return _with_poi_and_holiday_counts(scoring_df, poi_counts, holidays).select(
        "outlet_id", *MONTHLY_FEATURES
    )


def _with_poi_and_holiday_counts(
    monthly: DataFrame, poi_counts: DataFrame, holidays: DataFrame
) -> DataFrame:
    return with_holiday_count(
        monthly.join(poi_counts, "outlet_id"), holidays, spread_by=["outlet_id"]
    )


def build_category_codes(
    df: DataFrame, columns: Sequence[str] = CATEGORICAL_FEATURES
) -> DataFrame:
    """Assign zero-based codes to each column's distinct values in code point order, with a row count per value."""
    categories = df.unpivot([], list(columns), "column_name", "category").dropna()
    category_counts = materialize(
        categories.groupBy("column_name", "category").agg(F.count("*").alias("n_rows"))
    )
    ranked_df = with_group_rank(category_counts, ["column_name"], ["category"], "rank")
    return ranked_df.select(
        "column_name",
        "category",
        (F.col("rank") - 1).cast("int").alias("category_code"),
        "n_rows",
    )


def build_peer_pattern_frame(gold_with_statistics: DataFrame) -> DataFrame:
    """Return gold rows of unconstrained outlets, labelled with the outlet's seasonally scaled largest transaction.

    Rows from all months are included, although the label is named ``jan_target``. Missing features are filled with 0.
    """
    unconstrained_df = gold_with_statistics.filter(~F.col("is_constrained"))
    seasonal_df = unconstrained_df.withColumn(
        "season_mult", season_multiplier(F.col("seasonality_index"))
    )
    label = (F.col("max_vol") * F.col("season_mult")).alias("jan_target")
    labelled_df = seasonal_df.select(
        "row_id", "outlet_row_id", "outlet_id", *PEER_PATTERN_FEATURES, label
    )
    return labelled_df.fillna(0, list(PEER_PATTERN_FEATURES))
