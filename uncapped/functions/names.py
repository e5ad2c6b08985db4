"""Helpers for source column names, which may contain special characters or collide with other names."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def named(name: str) -> Column:
    """Reference a top-level column by its exact name, quoting it to handle dots and backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def make_unique_name(
    name: str, existing_names: Iterable[str], prefix: str = "_"
) -> str:
    """Prepend ``prefix`` to ``name`` until it no longer collides with ``existing_names``, ignoring case."""
    existing_names = {existing_name.lower() for existing_name in existing_names}
    while name.lower() in existing_names:
        name = prefix + name
    return name
