"""Lossless import and export of the two file formats that analysts use to exchange DataFrames.

- `indexed_csv`: a header followed by one record per row. The first column is unnamed and holds the row index. An
  unquoted empty field is null, and a quoted one is an empty string.
- `column_json`: one object per file, `{column: {index: value}}`.

A table can span any number of files, each containing complete rows. Neither format is splittable, so each file is read
by a single task; exports limit the number of rows per file. Neither import nor export requires a shuffle.
"""

import json
import uuid
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    AtomicType,
    DataType,
    DateType,
    IntegralType,
    MapType,
    StructType,
    TimestampType,
)

from hearthbook.errors import ConfigError
from hearthbook.functions.dates import to_utc_date
from hearthbook.operators.rows import (
    create_empty_df,
    require_columns,
    with_costly_column,
)
from hearthbook.schemas import LONG, STRING, make_struct
from hearthbook.sources.files import Location
from hearthbook.workspace import materialize, distribute_package

INDEXED_CSV, COLUMN_JSON = FORMATS = "indexed_csv", "column_json"
ROW_INDEX_COLUMN = "row_index"
MAX_ROWS_PER_CSV_FILE = 1_000_000

_TIMESTAMP_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}
_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def with_row_index(df: DataFrame) -> DataFrame:
    """Add a unique, non-consecutive row index and materialize the result so that it is stable across exports."""
    return materialize(df.withColumn(ROW_INDEX_COLUMN, F.monotonically_increasing_id()))


def export_rows(df: DataFrame, output_dir: str, file_format: str) -> None:
    """Write `df`, which must have a `row_index` column, to a new directory."""
    require_columns(df, [ROW_INDEX_COLUMN])
    _validate_format_and_schema(file_format, df.schema)
    columns = [name for name in df.columns if name != ROW_INDEX_COLUMN]
    if file_format == INDEXED_CSV:
        writer = df.select(F.col(ROW_INDEX_COLUMN).alias(""), *columns).write
        writer.options(
            **_CSV_OPTIONS,
            **_TIMESTAMP_OPTIONS,
            maxRecordsPerFile=MAX_ROWS_PER_CSV_FILE,
        ).csv(output_dir)
    else:
        distribute_package(df.sparkSession)
        cells_df = df.select(
            [
                F.to_json(
                    F.create_map(ROW_INDEX_COLUMN, name), _TIMESTAMP_OPTIONS
                ).alias(name)
                for name in columns
            ]
        )
        cells_df.mapInArrow(_merge_json_batches, "document string").write.option(
            "maxRecordsPerFile", 1
        ).text(output_dir)


def _merge_json_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge the single-entry JSON objects in each Arrow batch into one document. Spark limits the batch size."""

    def merge_cells(cells: pa.Array) -> str:
        entries = pa.ListArray.from_arrays(
            [0, len(cells)], pc.utf8_slice_codeunits(cells, 1, -1).cast(pa.string())
        )
        return f"{{{pc.binary_join(entries, ',')[0].as_py()}}}"

    for batch in batches:
        columns_json = ",".join(
            f"{json.dumps(name)}:{merge_cells(batch[name])}"
            for name in batch.column_names
        )
        yield pa.record_batch({"document": [f"{{{columns_json}}}"]})


def import_rows(
    spark: SparkSession, location: str, file_format: str, schema: StructType
) -> DataFrame:
    """Read `row_index` and the `schema` columns from a file or directory, including output from other tools.

    Columns are resolved by name; extra columns are ignored and missing ones are null. For compatibility with DataFrame
    libraries, integers may end in `.0`, and dates and timestamps may be epoch milliseconds. Malformed input fails the
    job. All CSV files in a directory must have the same header.
    """
    _validate_format_and_schema(file_format, schema)
    path = Location(spark, location).required().path
    output_schema = make_struct(make_struct(**{ROW_INDEX_COLUMN: LONG}), schema)
    if not spark.read.text(path).inputFiles():
        return create_empty_df(spark, output_schema)
    raw_df = (
        _read_csv(spark, path)
        if file_format == INDEXED_CSV
        else _read_json(spark, path, schema.names)
    )
    raw_df = raw_df.to(make_struct(**dict.fromkeys(output_schema.names, STRING)))
    return raw_df.select(
        [
            _cast_or_raise(F.col(field.name), field.dataType).alias(field.name)
            for field in output_schema
        ]
    )


def _read_csv(spark: SparkSession, path: str) -> DataFrame:
    # The parser substitutes its null marker for unquoted empty fields, so the marker must not collide with real data.
    reader = spark.read.options(
        **_CSV_OPTIONS, multiLine="true", nullValue=uuid.uuid4().hex, mode="FAILFAST"
    )
    index_name, *column_names = reader.csv(path).columns
    csv_schema = make_struct(
        **dict.fromkeys(
            ["" if index_name == "_c0" else index_name, *column_names], STRING
        )
    )
    return reader.schema(csv_schema).csv(path).toDF(ROW_INDEX_COLUMN, *column_names)


def _read_json(spark: SparkSession, path: str, column_names: list[str]) -> DataFrame:
    """Transpose each file without a shuffle. Zipping a column with the full index aligns its values in linear time."""
    json_schema = make_struct(**dict.fromkeys(column_names, MapType(STRING, STRING)))
    files_df = spark.read.text(path, wholetext=True)
    parsed_df = with_costly_column(
        files_df, "columns", F.from_json("value", json_schema, {"mode": "FAILFAST"})
    )
    column_maps = [
        F.coalesce(F.col("columns")[name], F.create_map()) for name in column_names
    ]
    indexed_df = with_costly_column(
        parsed_df, "indexes", F.array_distinct(F.concat(*map(F.map_keys, column_maps)))
    )
    indexed_df = with_costly_column(
        indexed_df, "frame", F.map_from_arrays("indexes", "indexes")
    )
    aligned = [
        F.map_values(F.map_zip_with("frame", column, lambda index, _, value: value))
        for column in column_maps
    ]
    return indexed_df.select(F.inline(F.arrays_zip("indexes", *aligned))).toDF(
        ROW_INDEX_COLUMN, *column_names
    )


def _cast_or_raise(column: Column, data_type: DataType) -> Column:
    value = column.try_cast(data_type)
    if isinstance(data_type, IntegralType):
        value = F.regexp_replace(column, r"\.0+\z", "").try_cast(data_type)
    elif isinstance(data_type, DateType | TimestampType):
        timestamp = F.timestamp_millis(column.try_cast(LONG))
        value = F.coalesce(
            to_utc_date(timestamp) if isinstance(data_type, DateType) else timestamp,
            value,
        )
    cast_error = F.raise_error(
        F.format_string(f"cannot read '%s' as {data_type.simpleString()}", column)
    )
    return F.when(F.isnotnull(column), F.coalesce(value, cast_error))


def _validate_format_and_schema(file_format: str, schema: StructType) -> None:
    if file_format not in FORMATS:
        raise ConfigError(f"unknown format {file_format!r}; known are {list(FORMATS)}")
    if nested_columns := [
        field.name for field in schema if not isinstance(field.dataType, AtomicType)
    ]:
        raise ConfigError(
            f"the nested columns {nested_columns} have no place in a flat file"
        )
