"""Helpers for running vectorized code over Arrow batches of full texts, in chunks of a few megabytes."""

from collections.abc import Callable, Iterator, Mapping, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from hearthbook.llm.columns import temp_column_name
from hearthbook.workspace import distribute_package

# Intermediate arrays take about 20x the size of their chunk, so this bounds Python worker memory.
CHUNK_SIZE = 2 * 2**20


def with_arrow_columns(
    df: DataFrame,
    compute_fn: Callable[..., Mapping[str, object]],
    schema: str,
    inputs: Sequence[Column],
    chunk_size: int = CHUNK_SIZE,
) -> DataFrame:
    """Add the columns in `schema` by calling `compute_fn` on each chunk, with one Arrow array per input.

    Only `inputs` are sent to Python. The first must be a string or array column; its lengths set the chunk boundaries.
    """
    distribute_package(df.sparkSession)
    result_type = StructType.fromDDL(schema)
    fields = list(to_arrow_type(result_type))

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for chunk in chunk_slices(batch.field(0), chunk_size):
                outputs = compute_fn(*batch[chunk].flatten())
                columns = [
                    _to_arrow_array(outputs[field.name], field.type) for field in fields
                ]
                yield pa.StructArray.from_arrays(columns, fields=fields)

    # Mark the UDF non-deterministic so that a filter on its output does not make Spark evaluate it twice.
    udf = F.arrow_udf(process_batches, result_type).asNondeterministic()
    result_col = temp_column_name()
    input_struct = F.struct(
        *[column.alias(f"input_{i}") for i, column in enumerate(inputs)]
    )
    result_df = df.withColumn(result_col, udf(input_struct))
    return result_df.withColumns(
        {field: F.col(result_col)[field] for field in result_type.names}
    ).drop(result_col)


def _to_arrow_array(values: object, data_type: pa.DataType) -> pa.Array:
    return (
        values.cast(data_type)
        if isinstance(values, pa.Array)
        else pa.array(values, data_type)
    )


def chunk_slices(values: pa.Array, chunk_size: int = CHUNK_SIZE) -> list[slice]:
    """Return slices of about `chunk_size` bytes or elements over a string or list array. Values are never split."""
    lengths = (
        pc.list_value_length(values)
        if pa.types.is_list(values.type)
        else pc.binary_length(values)
    )
    split_points = (
        np.flatnonzero(
            np.diff(
                lengths_to_bounds(lengths.fill_null(0).to_numpy())[1:] // chunk_size
            )
        )
        + 1
    )
    return [
        slice(start, end) for start, end in pairwise([0, *split_points, len(values)])
    ]


def whole(values: pa.Array | pa.ChunkedArray) -> pa.Array:
    return values.combine_chunks() if isinstance(values, pa.ChunkedArray) else values


def flatten_bytes(values: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of a string or binary array, and the offsets of its values."""
    values = whole(values).cast(pa.large_binary())
    if not len(values):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = values.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def to_binary_array(
    data: np.ndarray, bounds: np.ndarray, data_type: pa.DataType = pa.large_binary()
) -> pa.Array:
    """Build a binary array by splitting `data` at `bounds`, which are element offsets rather than byte offsets."""
    offsets = bounds.astype(np.int64) * data.itemsize
    return pa.Array.from_buffers(
        data_type, len(bounds) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    )


def to_string_array(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    return to_binary_array(data, bounds, pa.large_string())


def lists(values: np.ndarray | pa.Array, bounds: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(bounds.astype(np.int32), values)


def group_into_lists(
    values: np.ndarray | pa.Array, row_indices: np.ndarray, n_rows: int
) -> pa.Array:
    """Group `values` into `n_rows` lists by `row_indices`, which must be sorted in ascending order."""
    return lists(values, np.searchsorted(row_indices, np.arange(n_rows + 1)))


def flatten_lists(values: pa.Array | pa.ChunkedArray) -> tuple[pa.Array, np.ndarray]:
    """Return the flattened elements of a list array, and the offsets of its lists. Null lists are treated as empty."""
    values = whole(values)
    return values.flatten(), lengths_to_bounds(
        pc.list_value_length(values).fill_null(0).to_numpy()
    )


def lengths_to_bounds(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def bounds_to_row_indices(bounds: np.ndarray) -> np.ndarray:
    """Return the row index of each flattened element."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum integer or boolean `values` over each segment delimited by `bounds`."""
    return np.diff(lengths_to_bounds(values)[bounds])


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges given by `starts` and `lengths`."""
    bounds = lengths_to_bounds(lengths)
    return np.repeat(starts - bounds[:-1], lengths) + np.arange(bounds[-1])


def window_coverage_mask(start_mask: np.ndarray, window_size: int) -> np.ndarray:
    """Return a mask of the elements covered by any window of `window_size` that starts where `start_mask` is set."""
    n_started = np.cumsum(start_mask)
    return (
        n_started
        > np.concatenate([np.zeros(window_size, n_started.dtype), n_started])[
            : len(n_started)
        ]
    )


def run_bounds(*columns: np.ndarray) -> np.ndarray:
    """Return the offsets of the runs of consecutive equal rows."""
    is_boundary = np.ones(len(columns[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(is_boundary)


def lookup_indices(values: np.ndarray, value_set: np.ndarray) -> np.ndarray:
    """Return each value's index in `value_set`, whose entries must be distinct, or -1 if it is missing."""
    return pc.index_in(pa.array(values), pa.array(value_set)).fill_null(-1).to_numpy()
