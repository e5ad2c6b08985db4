"""Calendar expressions over ``cal_year`` and ``cal_month``."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

LATE_AFTER_MONTHS = 2


def month_index(year: Column, month: Column) -> Column:
    """Return a sequential month index that is continuous across year boundaries."""
    return year.cast("long") * 12 + month


def reported_month_index() -> Column:
    """Return the month index of a row's reporting period."""
    return month_index(F.col("cal_year"), F.col("cal_month"))


def received_month() -> Column:
    """Truncate ``received_at`` to the first day of the month."""
    return F.trunc(F.col("received_at").cast("date"), "month")


def is_late() -> Column:
    """Check whether a transaction arrived two or more months after its reporting month; null if either is unknown."""
    return (
        month_index(F.year("received_at"), F.month("received_at"))
        - reported_month_index()
        >= LATE_AFTER_MONTHS
    )


def encode_cyclical_month() -> dict[str, Column]:
    """Encode the month as sine and cosine features so that December and January are adjacent."""
    angle = F.col("cal_month") * (2 * math.pi) / 12
    return {
        "month_sin": F.round(F.sin(angle), 9),
        "month_cos": F.round(F.cos(angle), 9),
    }


def parse_iso_date(date_string: Column) -> Column:
    """Parse a date in strict yyyy-MM-dd format, returning null for any other input."""
    return F.when(
        date_string.rlike(r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"),
        date_string.try_cast("date"),
    )
