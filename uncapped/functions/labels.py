"""Allowed values of categorical columns, and expressions to normalize and encode them."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

_WHITESPACE_PATTERN = r"\p{IsWhite_Space}"
_TRIM_PATTERN = (
    rf"\A{_WHITESPACE_PATTERN}++|(?<!{_WHITESPACE_PATTERN}){_WHITESPACE_PATTERN}++\z"
)


def translate(label: Column, mapping: Mapping[str, object], default: object) -> Column:
    """Look up a label in ``mapping`` by exact match, returning ``default`` for unknown or null labels."""
    lookup_map = F.create_map(
        *[F.lit(item) for entry in mapping.items() for item in entry]
    )
    return F.coalesce(F.try_element_at(lookup_map, label), F.lit(default))


@dataclass(frozen=True)
class Vocabulary:
    """The allowed labels for a column, with corrections for known misspellings."""

    labels: tuple[str, ...]
    corrections: Mapping[str, str]

    def clean(self, label: Column) -> Column:
        """Trim leading and trailing Unicode whitespace, then apply corrections by exact, case-sensitive match."""
        trimmed = F.regexp_replace(label, _TRIM_PATTERN, "")
        return translate(trimmed, self.corrections, trimmed)


# Allowed outlet types and sizes, with their spelling corrections. Sizes are listed in ascending order.
_TYPE_LABELS = ("Hotel", "Grocery", "SMMT", "Pharmacy", "Kiosk", "Bakery", "Eatery")
OUTLET_TYPES = Vocabulary(
    _TYPE_LABELS,
    {
        "Bakry": "Bakery",
        "Grocry": "Grocery",
        **{label.lower(): label for label in _TYPE_LABELS},
    },
)
OUTLET_SIZES = Vocabulary(
    ("Small", "Medium", "Large", "Extra Large"), {"small": "Small"}
)

# Demand multiplier for each distributor seasonality label.
SEASON_MULTIPLIERS = {"Favorable": 1.2, "Moderate": 1.0, "Un-Favorable": 0.8}


def size_ordinal(size: Column) -> Column:
    """Encode outlet size as an ordinal from 1 to 4. Unknown sizes default to 1, the smallest."""
    return translate(
        size, {label: rank for rank, label in enumerate(OUTLET_SIZES.labels, 1)}, 1
    )


def season_multiplier(label: Column) -> Column:
    """Return the demand multiplier for a seasonality label. Unknown or null labels default to 1.0."""
    return translate(label, SEASON_MULTIPLIERS, 1.0)


def peer_group() -> Column:
    """Build the peer group key from the outlet type and distributor ID."""
    return F.concat("outlet_type", F.lit("_"), "distributor_id")
