"""Numeric column expressions and aggregate functions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Added to denominators to avoid division by zero.
EPSILON = 1e-8


def clip(value: Column, lower: float, upper: float) -> Column:
    """Clip a value to ``[lower, upper]``, preserving nulls."""
    return F.when(value < lower, lower).when(value > upper, upper).otherwise(value)


def round_half_even(value: Column, decimals: int) -> Column:
    """Round to ``decimals`` places by scaling, rounding half to even, and scaling back."""
    scale = 10.0**decimals
    return F.rint(value * scale) / scale


def points_if(condition: Column, points: float = 1) -> Column:
    """Return ``points`` where the condition is true, and 0 where it is false or null."""
    return F.when(condition, points).otherwise(0)


def fraction_where(condition: Column) -> Column:
    """Aggregate function: return the fraction of rows in a group that satisfy the condition."""
    return F.try_divide(F.count_if(condition), F.count("*"))


def weighted_mean(value: Column, weight_col: str) -> Column:
    """Aggregate function: return the weighted mean of a numeric column, or the weighted rate of a boolean one."""
    return F.try_divide(
        F.sum(value.cast("double") * F.col(weight_col)), F.sum(weight_col)
    )


def is_constant(value: Column | str) -> Column:
    """Aggregate function: return whether all values in a group are equal."""
    return F.min(value) == F.max(value)


def sample_std(value: Column | str) -> Column:
    """Aggregate function: return the sample standard deviation (null for one value, exactly 0 for equal values)."""
    return F.when(
        F.count(value) > 1,
        F.when(is_constant(value), 0.0).otherwise(F.stddev_samp(value)),
    )


def population_std(value: Column | str) -> Column:
    """Aggregate function: return the population standard deviation (exactly 0 for equal values)."""
    return F.when(is_constant(value), 0.0).otherwise(F.stddev_pop(value))
