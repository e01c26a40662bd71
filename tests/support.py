"""Test helpers for building small tables and comparing results."""

import math
import threading
from collections import Counter
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from datetime import datetime, timezone
from pathlib import Path
from typing import Any

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from hearthbook.sources.catalog import SOURCE_SCHEMAS
from hearthbook.sources.files import VersionLog
from hearthbook.sources.table import Table

_DUCKDB_LOCK = threading.Lock()


def write_rows(path: Path, rows: list[dict], schema: StructType) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(rows, to_arrow_schema(schema)), path, row_group_size=500
    )


def write_sources(directory: Path, tables: Mapping[str, list[dict]]) -> str:
    """Write every source table to `directory` as Parquet. Columns missing from a row are written as null."""
    assert set(tables) <= set(SOURCE_SCHEMAS)
    for name, schema in SOURCE_SCHEMAS.items():
        write_rows(directory / f"{name}.parquet", tables.get(name, []), schema)
    return str(directory)


def frame(spark: SparkSession, schema: StructType | str, rows: list) -> DataFrame:
    """Create a DataFrame from dicts or tuples."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row, strict=True))
        for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def values(df: DataFrame, *columns: str) -> list:
    """Collect the selected columns as sorted tuples, or as sorted scalars if exactly one column is given."""
    rows = [tuple(row) for row in df.selectExpr(*(columns or "*")).collect()]
    rows.sort(key=lambda row: [(value is not None, value) for value in row])
    return [row[0] for row in rows] if len(columns) == 1 else rows


def get_selected_parameters(request: pytest.FixtureRequest, name: str) -> list:
    """Return parameter `name` for each selected test in the current module that uses the requesting fixture."""
    tests = [test for test in request.session.items if test.module is request.module]
    return [
        test.callspec.params[name]
        for test in tests
        if request.fixturename in test.fixturenames
    ]


def query_duckdb(directory: Path | str, sql: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query under a lock and on a single thread, so that execution is deterministic."""
    with _DUCKDB_LOCK, duckdb.connect(config={"threads": 1}) as connection:
        for name in SOURCE_SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{directory}/{name}.parquet'"
            )
        result = connection.sql(sql)
        return list(result.columns), result.fetchall()


def assert_matches_sql(df: DataFrame, directory: Path | str, sql: str) -> None:
    """Assert that `df` has the same rows as the DuckDB query result, including duplicates and ignoring order."""
    columns, expected = query_duckdb(directory, sql)
    assert df.columns == columns
    actual = [tuple(row.values()) for row in df.toArrow().to_pylist()]
    assert len(actual) == len(expected)
    for got, wanted in zip(_sort_rows(actual), _sort_rows(expected)):
        assert all(
            map(_values_match, got, wanted)
        ), f"{dict(zip(columns, got))} != {dict(zip(columns, wanted))}"


def _sort_rows(rows: list[tuple]) -> list[list]:
    def normalize_timestamp(value: object) -> object:
        is_tz_aware = isinstance(value, datetime) and value.tzinfo
        return (
            value.astimezone(timezone.utc).replace(tzinfo=None)
            if is_tz_aware
            else value
        )

    def sort_key(row: list) -> tuple:
        non_floats = [repr(value) for value in row if not isinstance(value, float)]
        return non_floats, [value for value in row if isinstance(value, float)]

    return sorted(
        ([normalize_timestamp(value) for value in row] for row in rows), key=sort_key
    )


def _values_match(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-12, abs_tol=1e-12)
    return type(got) is type(wanted) and got == wanted


def get_executed_plan_nodes(df: DataFrame) -> list[Any]:
    """Execute `df` and return the nodes of its final physical plan."""

    def walk_plan(node: Any) -> Iterator[Any]:
        yield node
        if node.nodeName() == "AdaptiveSparkPlan":
            yield from walk_plan(node.executedPlan())
        elif node.nodeName().endswith("QueryStage"):
            yield from walk_plan(node.plan())
        for index in range(node.children().size()):
            yield from walk_plan(node.children().apply(index))

    df.collect()
    return list(walk_plan(df._jdf.queryExecution().executedPlan()))


def _get_plan_metric(df: DataFrame, node_name: str, metric: str) -> list[int]:
    nodes = [
        node
        for node in get_executed_plan_nodes(df)
        if node.nodeName().startswith(node_name)
    ]
    return [node.metrics().apply(metric).value() for node in nodes]


def get_shuffle_row_counts(df: DataFrame) -> list[int]:
    """Execute `df` and return the number of rows written by each shuffle in the final plan."""
    return _get_plan_metric(df, "Exchange", "shuffleRecordsWritten")


def get_scan_row_counts(df: DataFrame) -> list[int]:
    """Execute `df` and return the number of rows read by each Parquet scan in the final plan."""
    return _get_plan_metric(df, "Scan parquet", "numOutputRows")


def get_partition_sizes(df: DataFrame) -> list[int]:
    """Return the row count of each non-empty partition, evaluating all columns."""
    return list(
        Counter(
            row[0] for row in df.selectExpr("spark_partition_id()", "*").collect()
        ).values()
    )


@contextmanager
def settings(spark: SparkSession, changed: Mapping[str, object]) -> Iterator[None]:
    """Temporarily override the Spark session configuration, restoring it on exit."""
    original_conf = {name: spark.conf.get(name, None) for name in changed}
    for name, value in changed.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


@contextmanager
def stop_at_commit(table: Table) -> Iterator[None]:
    """Simulate a crash after data is written to `table` but before the commit, and assert that the block hits it."""
    original_publish = VersionLog.publish

    def failing_publish(log: VersionLog, number: int, content: dict) -> None:
        if log.folder.path == table.location.path:
            raise InterruptedError
        original_publish(log, number, content)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(VersionLog, "publish", failing_publish)
        yield
