"""Cleaning and validation chains for each source. Rule order affects the result."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from uncapped.functions.labels import OUTLET_SIZES, OUTLET_TYPES
from uncapped.operators.screening import ValidationChain
from uncapped.sources.tables import DISTRIBUTOR_MONTH_KEYS, TRANSACTION_KEY


@dataclass(frozen=True)
class CleaningRules:
    """Options for cleaning the sources.

    ``holiday_format`` is a Spark datetime pattern (default yyyy-MM-dd). ``strict_labels`` rejects unknown labels.
    """

    holiday_format: str | None = None
    strict_labels: bool = False


def screen_holidays(
    raw_df: DataFrame, date_format: str | None = None
) -> ValidationChain:
    """Deduplicate holidays and require complete rows with valid dates. A date may have multiple holiday types."""
    chain = (
        ValidationChain.of(raw_df)
        .require_complete()
        .deduplicate()
        .parse_dates("holiday_date", date_format)
    )
    return chain.cast("holiday_date", "date") if date_format else chain


def screen_coordinates(raw_df: DataFrame) -> ValidationChain:
    """Keep the first complete row per outlet. The outlet is dropped if that row has invalid coordinates."""
    return (
        ValidationChain.of(raw_df)
        .require_complete()
        .deduplicate(["outlet_id"])
        .require_position()
    )


def screen_seasonality(raw_df: DataFrame) -> ValidationChain:
    """Keep the first row per distributor and month. The key is dropped if that row has no label."""
    return (
        ValidationChain.of(raw_df)
        .deduplicate(DISTRIBUTOR_MONTH_KEYS)
        .require_complete()
    )


def screen_outlets(
    raw_df: DataFrame,
    coordinates: DataFrame,
    keys: Sequence[str] | None = None,
    strict_labels: bool = False,
) -> ValidationChain:
    """Normalize outlet labels, deduplicate, and require complete rows with valid coordinates.

    Unknown labels are kept unless ``strict_labels`` is set. By default only exact duplicates are removed, so an outlet
    keeps all of its conflicting rows. Pass ``keys=["outlet_id"]`` to keep only its first row.
    """
    cleaned = _clean_outlet_labels(
        ValidationChain.of(raw_df).require_complete(), strict_labels
    )
    return cleaned.deduplicate(keys).require_parent("outlet_id", coordinates)


def screen_outlet_labels(raw_df: DataFrame) -> ValidationChain:
    """Run only the strict label validation: normalize labels and reject any outside the allowed values."""
    return _clean_outlet_labels(
        ValidationChain.of(raw_df, keep_blanks=True), is_strict=True
    )


def screen_transactions(
    raw_df: DataFrame,
    coordinates: DataFrame,
    seasonality: DataFrame,
    prefilter: bool = True,
) -> ValidationChain:
    """Keep the first row per transaction key and validate it. A later duplicate never replaces an invalid first row."""
    return require_valid_sale(
        ValidationChain.of(raw_df).deduplicate(TRANSACTION_KEY, sift=prefilter),
        coordinates,
        seasonality,
    )


def require_valid_sale(
    chain: ValidationChain, coordinates: DataFrame, seasonality: DataFrame
) -> ValidationChain:
    """Require complete rows, valid outlet and distributor foreign keys, and non-negative volume and bill value."""
    return (
        chain.require_complete(optional=["received_at"])
        .require_parent("outlet_id", coordinates)
        .require_parent("distributor_id", seasonality)
        .require_range("volume_liters", low=0)
        .require_range("total_bill_value", low=0)
    )


def _clean_outlet_labels(chain: ValidationChain, is_strict: bool) -> ValidationChain:
    cleaned = chain.clean_labels("outlet_type", OUTLET_TYPES).clean_labels(
        "outlet_size", OUTLET_SIZES
    )
    if not is_strict:
        return cleaned
    return cleaned.require_known("outlet_type", OUTLET_TYPES).require_known(
        "outlet_size", OUTLET_SIZES
    )
