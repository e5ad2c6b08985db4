"""Evaluation metrics over *pairs*: rows with a ``model_name``, a unique ``row_id``, ``y_true`` and ``y_pred``.

Error is ``y_pred - y_true``. Apply ``filter_valid_pairs`` first. Most metrics scan their input more than once.
"""

import sys
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from uncapped.functions.missing import is_number
from uncapped.functions.numeric import clip, is_constant, population_std, fraction_where
from uncapped.functions.records import make_struct, aggregate_to_rows
from uncapped.operators.joins import lookup_join
from uncapped.operators.percentiles import aggregate_with_percentiles
from uncapped.operators.ranking import with_row_number
from uncapped.sources.scratch import materialize
from uncapped.sources.tables import MONTH_KEYS

MODEL_COLUMN = "model_name"
POTENTIAL = "potential"
CONSTRAINT = "constraint"
FRONTIER = "frontier"

VOLUME_BAND_FRACTIONS = (0.25, 0.5, 0.75)
CONSTRAINT_BAND_EDGES = (0.0, 0.25, 0.5, 0.75)
CALIBRATION_BINS = 10
RISK_THRESHOLDS = tuple(tenths / 10 for tenths in range(1, 10))
HEADLINE_METRICS = ("mae", "rmse", "mape", "r2", "n_samples")

# Low bits dropped from the row id at each aggregation level, which caps every window partition at 131,072 rows.
_ID_BITS_PER_LEVEL = (13, 17, 17, 17)


def filter_valid_pairs(scored_df: DataFrame, *model_names: str) -> DataFrame:
    """Keep pairs where ``y_true`` and ``y_pred`` are both valid numbers, optionally limited to ``model_names``."""
    valid_df = scored_df.filter(is_number("y_true") & is_number("y_pred"))
    return (
        valid_df.filter(F.col(MODEL_COLUMN).isin(*model_names))
        if model_names
        else valid_df
    )


def to_scored_pairs(
    df: DataFrame,
    model_name: str,
    actual_col: str,
    prediction_col: str,
    key_cols: Sequence[str],
    *extra_cols: str,
) -> DataFrame:
    """Materialize a model's output and return its valid pairs, numbered in order of the unique key ``key_cols``."""
    value_cols = F.col(actual_col).alias("y_true"), F.col(prediction_col).alias(
        "y_pred"
    )
    scored_df = materialize(
        df.select(
            F.lit(model_name).alias(MODEL_COLUMN), *key_cols, *extra_cols, *value_cols
        )
    )
    return with_row_number(filter_valid_pairs(scored_df), key_cols, "row_id")


def clip_risk_predictions(pairs: DataFrame) -> DataFrame:
    """Clip predictions to [0, 1]."""
    return pairs.withColumn("y_pred", clip(F.col("y_pred"), 0.0, 1.0))


def _error() -> Column:
    return F.col("y_pred") - F.col("y_true")


def build_metric_aggregates(*names: str) -> list[Column]:
    """Return aggregate expressions for the named metrics."""
    actual, error = F.col("y_true"), _error()
    mse = F.avg(error * error)
    # R-squared is undefined for a single pair; for constant actuals it is 1 for a perfect fit and 0 otherwise.
    constant_target_r2 = F.bool_and(error == 0).cast("double")
    r2 = F.when(is_constant(actual), constant_target_r2).otherwise(
        1 - F.try_divide(mse, F.var_pop(actual))
    )
    metric_exprs = {
        "n_samples": F.count("*"),
        "bias": F.avg(error),
        "mae": F.avg(F.abs(error)),
        "mse": mse,
        "rmse": F.sqrt(mse),
        "mape": F.avg(
            F.abs(error) / F.greatest(F.abs(actual), F.lit(sys.float_info.epsilon))
        ),
        "normalized_rmse": F.coalesce(
            F.try_divide(F.sqrt(mse), F.max(actual) - F.min(actual)), F.lit(0.0)
        ),
        "r2": F.when(F.count("*") > 1, r2),
        "coverage": fraction_where(actual <= F.col("y_pred")),
        "actual_min": F.min(actual),
        "actual_max": F.max(actual),
        "actual_mean": F.avg(actual),
        "actual_std": population_std(actual),
        "pred_mean": F.avg("y_pred"),
    }
    return [metric_exprs[name].alias(name) for name in names]


def compute_naive_errors(pairs: DataFrame) -> DataFrame:
    """Compute ``total_step`` per model: the sum of absolute differences between consecutive actuals by row id.

    Uses a tree aggregation: each range of ids is reduced to its first value, last value and partial sum, then adjacent
    ranges are merged level by level. No task processes all of a model's rows, regardless of the id distribution.
    """
    actual = F.col("y_true")
    id_ranges = pairs.select(
        MODEL_COLUMN,
        # Flip the sign bit so that ids keep their order when treated as unsigned.
        F.col("row_id").bitwiseXOR(-(2**63)).alias("run"),
        actual.alias("first"),
        actual.alias("last"),
        F.lit(0.0).alias("total_step"),
    )
    for bits in _ID_BITS_PER_LEVEL:
        previous = F.lag("last").over(
            Window.partitionBy(MODEL_COLUMN, "longer_run").orderBy("run")
        )
        abs_diff = F.coalesce(F.abs(F.col("first") - previous), F.lit(0.0))
        diff_df = id_ranges.withColumn(
            "longer_run", F.shiftrightunsigned("run", bits)
        ).withColumn("step", abs_diff)
        merged_df = diff_df.groupBy(MODEL_COLUMN, "longer_run").agg(
            F.min_by("first", "run").alias("first"),
            F.max_by("last", "run").alias("last"),
            F.sum(F.col("total_step") + F.col("step")).alias("total_step"),
        )
        id_ranges = merged_df.withColumnRenamed("longer_run", "run")
    return id_ranges.select(MODEL_COLUMN, "total_step")


def regression_metrics(pairs: DataFrame) -> DataFrame:
    """Compute twelve metrics per model. ``mase`` uses the previous row's actual as the naive forecast."""
    if pairs.isEmpty():
        raise ValueError(
            "There is nothing to evaluate: no pair has both an actual and a predicted value."
        )
    summary = aggregate_with_percentiles(
        pairs.withColumn("abs_error", F.abs(_error())),
        [MODEL_COLUMN],
        {"abs_error": {"median_ae": 0.5}},
        *build_metric_aggregates(
            "n_samples", "bias", "mae", "rmse", "mape", "normalized_rmse", "r2"
        ),
        F.min("y_true").alias("min_value"),
        F.max("y_true").alias("max_value"),
        F.avg("y_true").alias("mean_value"),
    )
    naive_mae = F.try_divide("total_step", F.col("n_samples") - 1)
    mase = F.coalesce(F.try_divide("mae", naive_mae), F.lit(0.0)).alias("mase")
    error_cols = [
        "mae",
        "rmse",
        "mape",
        "normalized_rmse",
        "r2",
        mase,
        "bias",
        "median_ae",
    ]
    target_cols = ["min_value", "max_value", "mean_value", "n_samples"]
    return summary.join(compute_naive_errors(pairs), MODEL_COLUMN).select(
        MODEL_COLUMN, *error_cols, *target_cols
    )


def compute_errors_by_volume_band(
    pairs: DataFrame, fractions: Sequence[float] = VOLUME_BAND_FRACTIONS
) -> DataFrame:
    """Compute error metrics per model and ``y_true`` band, with edges at 0 and per-model percentiles of ``y_true``."""
    edge_percentiles = {
        f"edge_{position}": fraction for position, fraction in enumerate(fractions)
    }
    edges = aggregate_with_percentiles(
        pairs, [MODEL_COLUMN], {"y_true": edge_percentiles}
    ).select(MODEL_COLUMN, F.array(F.lit(0.0), *edge_percentiles).alias("edges"))
    return _compute_errors_by_band(
        lookup_join(pairs, edges, [MODEL_COLUMN], spread_by=["row_id"]),
        len(fractions) + 1,
    )


def errors_by_constraint_level(
    pairs: DataFrame, edges: Sequence[float] = CONSTRAINT_BAND_EDGES
) -> DataFrame:
    """Compute error metrics for risk predictions in fixed bands of the actual constrained share."""
    return _compute_errors_by_band(
        clip_risk_predictions(pairs).withColumn(
            "edges", F.lit([float(edge) for edge in edges])
        ),
        len(edges),
    )


def _compute_errors_by_band(pairs: DataFrame, n_bands: int) -> DataFrame:
    """Aggregate errors by half-open band; the last is unbounded. Pairs in no band still count in the ``pct`` total."""
    actual = F.col("y_true")

    def is_in_band(band: int) -> Column:
        meets_lower_bound = actual >= F.get("edges", band - 1)
        return (
            meets_lower_bound
            if band == n_bands
            else meets_lower_bound & (actual < F.get("edges", band))
        )

    band = F.coalesce(
        *[F.when(is_in_band(number), number) for number in range(1, n_bands + 1)]
    )
    bounds = F.get("edges", band - 1).alias("lower_edge"), F.get("edges", band).alias(
        "upper_edge"
    )
    metric_names = ("actual_mean", "pred_mean", "mae", "rmse", "mape", "r2")
    band_metrics = pairs.groupBy(MODEL_COLUMN, band.alias("band"), *bounds).agg(
        *build_metric_aggregates("n_samples", *metric_names)
    )
    pct = (
        100
        * F.col("n_samples")
        / F.sum("n_samples").over(Window.partitionBy(MODEL_COLUMN))
    )
    result_df = band_metrics.select(
        MODEL_COLUMN,
        "band",
        "lower_edge",
        "upper_edge",
        "n_samples",
        pct.alias("pct"),
        *metric_names,
    )
    return result_df.filter(F.col("band").isNotNull())


def compute_calibration(pairs: DataFrame, n_bins: int = CALIBRATION_BINS) -> DataFrame:
    """Compare the mean predicted risk with the mean observed share in each non-empty, equal-width risk bin."""
    bin_index = F.least(F.floor(F.col("y_pred") * n_bins), F.lit(n_bins - 1)).cast(
        "int"
    )
    binned = clip_risk_predictions(pairs).groupBy(MODEL_COLUMN, bin_index.alias("bin"))
    means = binned.agg(
        *build_metric_aggregates("n_samples", "pred_mean"),
        F.avg("y_true").alias("true_mean"),
    )
    return means.withColumn(
        "calibration_error", F.abs(F.col("pred_mean") - F.col("true_mean"))
    )


def rank_residuals(pairs: DataFrame) -> DataFrame:
    """Compute each pair's error in litres and percent, with ``error_rank`` 1 for the worst. Other columns are kept."""
    residuals = pairs.withColumns(
        {
            "actual_liters": F.col("y_true"),
            "predicted_liters": F.col("y_pred"),
            "residual_liters": _error(),
            "abs_error": F.abs(_error()),
            "ape_percent": F.try_divide(
                100 * F.abs(_error()), F.abs(F.col("y_true") + 1e-6)
            ),
        }
    )
    return with_row_number(
        residuals.drop("y_true", "y_pred"),
        [F.desc("abs_error"), "row_id"],
        "error_rank",
    )


def build_assessment(pairs: DataFrame) -> DataFrame:
    """Return one row per model with ``performance``, ``target`` and ``residual`` structs."""
    summary = aggregate_with_percentiles(
        pairs.withColumns({"error": _error(), "abs_error": F.abs(_error())}),
        [MODEL_COLUMN],
        {"abs_error": {"median_ae": 0.5}, "error": {"error_median": 0.5}},
        *build_metric_aggregates(
            "n_samples", "mae", "rmse", "mape", "r2", "normalized_rmse"
        ),
        *build_metric_aggregates(
            "actual_min", "actual_max", "actual_mean", "actual_std"
        ),
        F.avg("error").alias("error_mean"),
        population_std("error").alias("error_std"),
        F.min("error").alias("error_min"),
        F.max("error").alias("error_max"),
    )

    def nest_columns(prefix: str, *names: str) -> Column:
        return F.struct(*[F.col(f"{prefix}_{name}").alias(name) for name in names])

    mape_percent = (100 * F.col("mape")).alias("mape_percent")
    return summary.select(
        MODEL_COLUMN,
        "n_samples",
        F.struct(
            "mae", "rmse", mape_percent, "r2", "normalized_rmse", "median_ae"
        ).alias("performance"),
        nest_columns("actual", "min", "max", "mean", "std").alias("target"),
        nest_columns("error", "mean", "std", "min", "max", "median").alias("residual"),
    )


def flatten_assessment(assessment: DataFrame) -> DataFrame:
    """Flatten the assessment structs, prefixing the ``target`` and ``residual`` fields with their struct name."""
    prefixed_cols = [
        F.col(struct_name)[name].alias(f"{struct_name}_{name}")
        for struct_name in ("target", "residual")
        for name in assessment.schema[struct_name].dataType.names
    ]
    return assessment.select(MODEL_COLUMN, "n_samples", "performance.*", *prefixed_cols)


def residual_summary(pairs: DataFrame) -> DataFrame:
    """Summarize each model's residuals, ``y_true - y_pred``. Residuals have the opposite sign to errors."""
    return aggregate_with_percentiles(
        pairs.withColumns(
            {
                "residual": F.col("y_true") - F.col("y_pred"),
                "abs_residual": F.abs(_error()),
            }
        ),
        [MODEL_COLUMN],
        {"abs_residual": {"median_abs_residual": 0.5}},
        F.avg("residual").alias("mean_residual"),
        population_std("residual").alias("std_residual"),
        F.min("residual").alias("min_residual"),
        F.max("residual").alias("max_residual"),
    )


def compare_models(
    pairs: DataFrame, model_names: Sequence[str] = (CONSTRAINT, FRONTIER)
) -> DataFrame:
    """Return one row per headline metric and one ``<model>_value`` column per model, null if it has no pairs."""
    model_metrics = (
        pairs.filter(F.col(MODEL_COLUMN).isin(*model_names))
        .groupBy(MODEL_COLUMN)
        .agg(*build_metric_aggregates(*HEADLINE_METRICS))
    )

    def pivot_metric(metric: str) -> Column:
        metric_value = F.col(metric).cast("double")
        values = {
            f"{name}_value": F.max(F.when(F.col(MODEL_COLUMN) == name, metric_value))
            for name in model_names
        }
        return make_struct(metric=metric, **values)

    return aggregate_to_rows(model_metrics, map(pivot_metric, HEADLINE_METRICS))


def compute_classification_metrics(
    pairs: DataFrame, thresholds: Sequence[float] = RISK_THRESHOLDS
) -> DataFrame:
    """Compute precision, recall and F1 for ``y_pred >= threshold`` at each risk threshold; null where undefined.

    A month belongs to the positive class if its actual constrained share is at least 0.5.
    """
    is_constrained = F.col("y_true") >= 0.5

    def build_threshold_metrics(threshold: float) -> Column:
        is_alarm = F.col("y_pred") >= threshold
        n_alarms = F.count_if(is_alarm)
        n_constrained = F.count_if(is_constrained)
        true_positives = F.count_if(is_alarm & is_constrained)
        return make_struct(
            threshold=threshold,
            n_alarms=n_alarms,
            n_constrained=n_constrained,
            precision=F.try_divide(true_positives, n_alarms),
            recall=F.try_divide(true_positives, n_constrained),
            f1=F.try_divide(2 * true_positives, n_alarms + n_constrained),
        )

    return aggregate_to_rows(pairs, map(build_threshold_metrics, thresholds))


def compute_monthly_errors(scored_df: DataFrame) -> DataFrame:
    """Compute errors and coverage per model and month for batch or streaming input. Invalid pairs are ignored."""
    valid_df = filter_valid_pairs(scored_df).dropna(subset=list(MONTH_KEYS))
    return valid_df.groupBy(MODEL_COLUMN, *MONTH_KEYS).agg(
        *build_metric_aggregates("n_samples", "bias", "mae", "rmse", "coverage")
    )
