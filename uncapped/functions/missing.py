"""Helpers that consistently treat null, NaN and empty strings as missing values."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, StringType, StructField

from uncapped.functions.names import named


def null_if_missing(field: StructField) -> Column:
    """Return the field's column with NaN and empty strings replaced by null."""
    value = named(field.name)
    if isinstance(field.dataType, StringType):
        return F.when(value != "", value)
    if isinstance(field.dataType, (DoubleType, FloatType)):
        return F.when(~F.isnan(value), value)
    return value


def normalize_missing_values(df: DataFrame) -> DataFrame:
    """Replace NaN and empty strings with null in every column."""
    return df.select(*[null_if_missing(field).alias(field.name) for field in df.schema])


def is_number(column: str) -> Column:
    """Check that a floating-point column is neither null nor NaN."""
    return F.col(column).isNotNull() & ~F.isnan(column)
