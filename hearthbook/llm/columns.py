"""Helpers for naming and reading columns of input DataFrames."""

import uuid

from pyspark.sql import Column
from pyspark.sql import functions as F


def temp_column_name() -> str:
    """Generate a unique temporary column name that will not collide with input columns."""
    return f"_{uuid.uuid4().int}"


def text_or_empty(column: str = "text") -> Column:
    """Cast a column to string, replacing nulls with the empty string."""
    return F.coalesce(F.col(column).cast("string"), F.lit(""))
