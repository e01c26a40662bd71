"""General-purpose DataFrame helpers."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hearthbook.errors import InputError
from hearthbook.functions.columns import array_literal


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as an empty relation."""
    return (
        spark.range(1)
        .select(F.lit(None).cast(schema).alias("row"))
        .select("row.*")
        .limit(0)
    )


def create_small_df(
    spark: SparkSession, rows: Iterable[Mapping[str, object]], row_schema: str
) -> DataFrame:
    """Create a single-partition DataFrame from a few driver-side rows, such as a job's metrics."""
    return spark.range(1, numPartitions=1).select(
        F.inline(array_literal(rows, row_schema))
    )


def require_columns(rows: DataFrame, columns: Iterable[str]) -> None:
    """Raise `InputError` if any of `columns` is missing."""
    if missing := [name for name in columns if name not in rows.columns]:
        raise InputError(f"the input lacks the columns {missing}")


def with_costly_column(rows: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column that is evaluated exactly once per row.

    Predicate pushdown inlines an ordinary column's expression into every downstream filter on it, which would parse
    the same document several times. Generator output is not inlined.
    """
    return rows.withColumn(name, F.inline(F.array(F.struct(value))))


def explode_with_position(array: Column | str, keep_empty: bool = False) -> Column:
    """Explode an array into (position, element) rows. Use this instead of `posexplode` on nested structs.

    Spark 4.1 prunes the output of `explode` incorrectly, and can crash, when a field is read both as a whole and
    through its subfields. The output of `inline` is not affected.
    """
    inline = F.inline_outer if keep_empty else F.inline
    return inline(
        F.transform(array, lambda element, position: F.struct(position, element))
    )


def first_failed_check(checks: Mapping[str, Column | str]) -> Column:
    """Return the name of the first true condition in `checks`, or null if there is none. Strings are parsed as SQL."""
    conditions = {
        name: F.expr(check) if isinstance(check, str) else check
        for name, check in checks.items()
    }
    return F.coalesce(
        *[F.when(condition, name) for name, condition in conditions.items()]
    )
