"""Jobs that evaluate stored predictions. Pairs with a missing actual or prediction are ignored."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from uncapped.operators import metrics
from uncapped.operators.joins import lookup_join
from uncapped.operators.metrics import CONSTRAINT, MODEL_COLUMN, POTENTIAL
from uncapped.plans.warehouse import Warehouse
from uncapped.sources.lake import Lake
from uncapped.sources.scratch import materialize
from uncapped.sources.tables import SCORED_PAIRS, read_table

RESIDUAL_COLUMNS = (
    "outlet_id",
    "outlet_type",
    "outlet_size",
    "actual_liters",
    "predicted_liters",
    "residual_liters",
    "abs_error",
    "ape_percent",
    "error_rank",
)


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute twelve regression metrics for each model. Raises ``ValueError`` if there are no valid pairs."""
    return metrics.regression_metrics(_read_valid_pairs(spark, data_dir))


def segment_matrix(
    spark: SparkSession,
    data_dir: str,
    output_root: str | None = None,
    quantiles: Sequence[float] = metrics.VOLUME_BAND_FRACTIONS,
) -> DataFrame:
    """Compute each model's errors by quantile band of the actual value, using quartiles by default."""
    matrix = materialize(
        metrics.compute_errors_by_volume_band(
            _read_valid_pairs(spark, data_dir), quantiles
        )
    )
    Lake(spark, output_root).export_csv(
        matrix.orderBy(MODEL_COLUMN, "band"), "errors_by_volume"
    )
    return matrix


def constraint_matrix(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Compute the constraint model's errors by actual constraint level."""
    matrix = materialize(
        metrics.errors_by_constraint_level(
            _read_valid_pairs(spark, data_dir, CONSTRAINT)
        ).drop(MODEL_COLUMN)
    )
    Lake(spark, output_root).export_csv(
        matrix.orderBy("band"), "errors_by_constraint_level"
    )
    return matrix


def calibration_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the predicted constraint risk with the observed constraint rate in ten calibration bins."""
    return metrics.compute_calibration(
        _read_valid_pairs(spark, data_dir, CONSTRAINT)
    ).drop(MODEL_COLUMN)


def constraint_classification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the constraint model as a binary classifier, with precision, recall and F1 at nine thresholds."""
    return metrics.compute_classification_metrics(
        _read_valid_pairs(spark, data_dir, CONSTRAINT)
    )


def residual_detail(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Rank the potential model's per-outlet residuals, largest error first."""
    profiles = Warehouse.open(spark, data_dir).profiles
    enriched_pairs = lookup_join(
        _read_valid_pairs(spark, data_dir, POTENTIAL),
        profiles,
        ["outlet_id"],
        "left",
        spread_by=["row_id"],
    )
    residuals = metrics.rank_residuals(enriched_pairs).select(
        "row_id", *RESIDUAL_COLUMNS
    )
    Lake(spark, output_root).export_csv(
        residuals.orderBy("error_rank"), "residuals_by_outlet"
    )
    return residuals


def residual_summary(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Summarize each model's residuals (actual minus predicted)."""
    summary = materialize(metrics.residual_summary(_read_valid_pairs(spark, data_dir)))
    Lake(spark, output_root).export_csv(summary, "residual_summary")
    return summary


def model_assessment(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Write one nested JSON record per model with its performance, target and residuals, and return it flattened."""
    assessment = Lake(spark, output_root).export_json(
        metrics.build_assessment(_read_valid_pairs(spark, data_dir)), "model_assessment"
    )
    return metrics.flatten_assessment(assessment)


def model_comparison(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Compare the key metrics of the constraint and frontier models."""
    comparison = materialize(metrics.compare_models(_read_valid_pairs(spark, data_dir)))
    Lake(spark, output_root).export_csv(comparison, "model_comparison")
    return comparison


def _read_valid_pairs(
    spark: SparkSession, data_dir: str, *model_names: str
) -> DataFrame:
    return metrics.filter_valid_pairs(
        read_table(spark, data_dir, SCORED_PAIRS), *model_names
    )
