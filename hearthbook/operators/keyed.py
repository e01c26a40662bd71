"""Skew-tolerant helpers for deduplicating, joining and updating rows by key."""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthbook.workspace import materialize, get_shuffle_partitions

# Salt buckets are sized so that this many fill a partition, which lets hash partitioning spread them evenly.
SALT_BUCKETS_PER_PARTITION = 16
# Keys with fewer rows than this are not worth salting.
MIN_ROWS_PER_PART = 50_000
# Bloom filter size in 64-bit words. One million keys give a false positive rate of about 1 in 67.
BLOOM_FILTER_WORDS = 2**20


def first_per_key(
    rows: DataFrame, key: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row per key by `order_by`. Each task emits one row per key, so hot keys add no cost."""
    return _deduplicate_by_key(rows, key, order_by, F.min_by)


def last_per_key(
    rows: DataFrame, key: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the last row per key by `order_by`."""
    return _deduplicate_by_key(rows, key, order_by, F.max_by)


def _deduplicate_by_key(
    rows: DataFrame,
    key: Sequence[str],
    order_by: Sequence[Column | str],
    agg_func: Callable[[Column, Column], Column],
) -> DataFrame:
    values = F.struct(*[name for name in rows.columns if name not in key])
    return (
        rows.groupBy(*key)
        .agg(agg_func(values, F.struct(*order_by)).alias("_row"))
        .select(*key, "_row.*")
    )


def join_null_safe(
    rows: DataFrame, other: DataFrame, key: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join on the `key` columns using null-safe equality.

    Also use this when one side was just grouped by the same key. A plain join would reuse the aggregation's
    partitioning, and adaptive query execution can only split a skewed key when both sides are freshly shuffled.
    """
    key_aliases = {name: f"_other_{name}" for name in key}
    condition = " AND ".join(
        f"`{name}` <=> `{other_name}`" for name, other_name in key_aliases.items()
    )
    return rows.join(
        other.withColumnsRenamed(key_aliases), F.expr(condition), how
    ).drop(*key_aliases.values())


def value_counts(rows: DataFrame, column: str) -> DataFrame:
    """Compute and materialize the `count` of each distinct value of `column`."""
    return materialize(rows.groupBy(column).count())


def join_salted(
    rows: DataFrame,
    lookup_df: DataFrame,
    column: str,
    counts_df: DataFrame | None = None,
) -> DataFrame:
    """Left-join `lookup_df`, which has few rows per value of `column`, salting hot keys to avoid partition skew.

    A key that exceeds one salt bucket is spread over several by input partition ID, and its lookup rows are replicated
    to each. There are fewer than `SALT_BUCKETS_PER_PARTITION` such keys per shuffle partition, which bounds the size
    of the broadcast. Pass `counts_df` to avoid counting `rows`; it only affects partition balance.
    """
    counts_df = value_counts(rows, column) if counts_df is None else counts_df
    total_count, max_count = counts_df.selectExpr(
        "coalesce(sum(count), 0)", "coalesce(max(count), 0)"
    ).first()
    bucket_size = max(
        MIN_ROWS_PER_PART,
        math.ceil(
            total_count
            / (SALT_BUCKETS_PER_PARTITION * get_shuffle_partitions(rows.sparkSession))
        ),
    )
    if max_count <= bucket_size:
        return join_null_safe(rows, lookup_df, [column])
    hot_keys_df = counts_df.filter(f"count > {bucket_size}").selectExpr(
        column, f"int(ceil(count / {bucket_size})) AS _parts"
    )

    def with_salt(df: DataFrame, salt_expr: str) -> DataFrame:
        return join_null_safe(df, F.broadcast(hot_keys_df), [column]).selectExpr(
            "* EXCEPT (_parts)", f"{salt_expr} AS _part"
        )

    salted_df = with_salt(rows, "coalesce(spark_partition_id() % _parts, 0)")
    replicated_df = with_salt(
        lookup_df, "explode(sequence(0, coalesce(_parts, 1) - 1))"
    )
    return join_null_safe(salted_df, replicated_df, [column, "_part"]).drop("_part")


def derive_per_distinct_value(
    rows: DataFrame, column: str, derive: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply `derive` to the distinct values of `column` and join the result back, replacing same-named columns."""
    counts_df = value_counts(rows, column)
    derived_df = derive(counts_df.select(column))
    return join_salted(
        rows.drop(*set(derived_df.columns) - {column}), derived_df, column, counts_df
    )


def bloom_prefilter(
    rows: DataFrame, keys_df: DataFrame, key: Sequence[str], invert: bool = False
) -> DataFrame:
    """Filter `rows` to those whose key is in `keys_df`, plus a few false positives, without shuffling `rows`.

    The Bloom filter has a fixed size, so it can be broadcast regardless of the number of keys. The cost of a subsequent
    exact join is then proportional to `keys_df`. With `invert`, return the rows that the filter rejects instead.
    """
    hash_expr = f"xxhash64({', '.join(f'`{name}`' for name in key)})"
    word_index = f"pmod(shiftright({hash_expr}, 6), {BLOOM_FILTER_WORDS})"
    bit_mask = f"shiftleft(1L, int({hash_expr} & 63))"
    typed_keys_df = keys_df.select(
        [F.col(name).cast(rows.schema[name].dataType) for name in key]
    )
    bloom_filter_df = typed_keys_df.groupBy(F.expr(f"{word_index} AS _word")).agg(
        F.expr(f"bit_or({bit_mask}) AS _bits")
    )
    might_contain = F.expr(f"{word_index} = _word AND (_bits & {bit_mask}) != 0")
    return rows.join(
        F.broadcast(bloom_filter_df),
        might_contain,
        "left_anti" if invert else "left_semi",
    )


def get_updated_rows(
    target_df: DataFrame,
    updates_df: DataFrame,
    key: Sequence[str],
    columns: Sequence[str],
) -> DataFrame:
    """Apply `updates_df` (one row per key) to `columns` and return the target rows that changed. Nulls overwrite.

    The `previous` struct holds the old values, and `update` holds the matching row of `updates_df`.
    """
    source_df = updates_df.select(*key, F.struct("*").alias("update"))
    updated_df = target_df.withColumn("previous", F.struct(*columns)).join(
        source_df, list(key)
    )
    updated_df = updated_df.withColumns(
        {name: F.col("update")[name] for name in columns}
    )
    return updated_df.filter(F.struct(*columns) != F.col("previous"))


def get_changed_values(updated_df: DataFrame, *id_columns: str) -> DataFrame:
    """Unpivot `get_updated_rows` output into `column_name`, `old_value` and `new_value` strings, one row per change."""
    columns = updated_df.schema["previous"].dataType.names
    stack_args = ", ".join(
        f"'{name}', string(previous.`{name}`), string(`{name}`)" for name in columns
    )
    unpivoted_df = updated_df.selectExpr(
        *id_columns,
        f"stack({len(columns)}, {stack_args}) AS (column_name, old_value, new_value)",
    )
    return unpivoted_df.filter("old_value IS DISTINCT FROM new_value")
