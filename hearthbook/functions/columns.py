"""Helpers for building columns from names and array literals."""

import json
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_column(value: Column | str) -> Column:
    """Convert a column name to a Column, returning an existing Column unchanged."""
    return F.col(value) if isinstance(value, str) else value


def array_literal(elements: Iterable[object], element_type: str) -> Column:
    """Build an array literal from scalar values, or from dicts for a struct element type.

    The array is passed as one JSON string that Spark constant-folds, whereas `lit` would make a JVM call per element.
    """
    return F.from_json(
        F.lit(json.dumps(list(elements))),
        f"array<{element_type}>",
        {"mode": "FAILFAST"},
    )
