"""Helpers for building reports with one row per column, metric or threshold in a single pass."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def make_struct(**fields: object) -> Column:
    """Build a struct column from named expressions and literals."""
    return F.struct(*[F.lit(value).alias(name) for name, value in fields.items()])


def aggregate_to_rows(df: DataFrame, agg_structs: Iterable[Column]) -> DataFrame:
    """Evaluate structs of aggregate expressions over all of ``df`` and return one row per struct."""
    return df.agg(F.array(*agg_structs).alias("records")).select(F.inline("records"))
