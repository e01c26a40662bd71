"""Exact row numbers and quantiles, computed without shuffling a whole table or group into a single partition."""

import math
from collections.abc import Sequence
from fractions import Fraction
from itertools import accumulate
from typing import Any

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hearthbook.functions.columns import array_literal
from hearthbook.operators.keyed import join_null_safe
from hearthbook.workspace import collect_bounded, materialize

# Each range is a shuffle partition, so the number of ranges depends on configuration, not on the row count.
MAX_RANGES = 1_000_000


def sort_rows(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Sort by `order_by`, breaking ties by input partition id to spread skewed sort keys over several tasks."""
    return (
        df.withColumn("_origin", F.spark_partition_id())
        .orderBy(*order_by, "_origin")
        .drop("_origin")
    )


def get_top_rows(df: DataFrame, k: int, order_by: Sequence[Column | str]) -> DataFrame:
    """Return the top `k` rows by `order_by`, with a 1-based rank in `place`. Each task emits only its local top `k`."""
    return (
        df.orderBy(*order_by)
        .limit(k)
        .withColumn("place", F.row_number().over(Window.orderBy(*order_by)))
    )


def with_row_number(
    df: DataFrame,
    output_col: str,
    order_by: Sequence[Column | str],
    group_by: Sequence[str] = (),
) -> DataFrame:
    """Add consecutive 1-based row numbers within each group, ordered by `order_by`.

    Rows are range-partitioned evenly, sorted and numbered within each partition. A group that spans several
    partitions is then offset by its row count in the preceding ones. The partitions are materialized first so that
    a task retry cannot change a row's position.
    """
    position_cols = {
        "_range": F.spark_partition_id(),
        "_place": F.monotonically_increasing_id(),
    }
    partitioned = materialize(
        sort_rows(df, [*group_by, *order_by]).withColumns(position_cols)
    )
    range_stats = partitioned.groupBy("_range", *group_by).agg(
        F.count("*").alias("_size"), F.min("_place").alias("_first_place")
    )
    if group_by:
        cumulative_size = F.sum("_size").over(
            Window.partitionBy(*group_by).orderBy("_range")
        )
        offsets = range_stats.withColumn(
            "_shift", cumulative_size - F.expr("_size + _first_place")
        )
        with_offsets = join_null_safe(
            partitioned, offsets, ["_range", *group_by], "inner"
        )
    else:
        with_offsets = partitioned.withColumn(
            "_shift",
            F.get(
                array_literal(_compute_range_offsets(range_stats), "bigint"), "_range"
            ),
        )
    return with_offsets.select(
        *df.columns, F.expr("_place + _shift + 1").alias(output_col)
    )


def _compute_range_offsets(range_stats: DataFrame) -> list[int | None]:
    """Return each range's offset from `_place` to a 0-based row index. Collects only one row per range."""
    offsets, preceding_rows = {}, 0
    for range_id, size, first_row_id in sorted(
        collect_bounded(range_stats, MAX_RANGES, "ranges")
    ):
        offsets[range_id] = preceding_rows - first_row_id
        preceding_rows += size
    return [offsets.get(range_id) for range_id in range(max(offsets, default=0) + 1)]


def with_cumulative_sums(
    df: DataFrame,
    columns: Sequence[str],
    order_by: Sequence[Column | str],
    group_by: Sequence[str],
) -> DataFrame:
    """Add `<column>_so_far`, the running total within each group by `order_by`, which must have no ties.

    As in `with_row_number`, sums are computed per materialized range partition and offset by the group's earlier ones.
    """
    partitioned = materialize(
        sort_rows(df, [*group_by, *order_by]).withColumn(
            "_range", F.spark_partition_id()
        )
    )
    range_totals = partitioned.groupBy("_range", *group_by).agg(
        *[F.sum(name).alias(name) for name in columns]
    )
    group_window = Window.partitionBy(*group_by).orderBy("_range")
    range_window = Window.partitionBy("_range", *group_by).orderBy(*order_by)
    offsets = F.struct(
        *[
            (F.sum(name).over(group_window) - F.col(name)).alias(name)
            for name in columns
        ]
    )
    with_offsets = join_null_safe(
        partitioned,
        range_totals.select("_range", *group_by, offsets.alias("_earlier")),
        ["_range", *group_by],
        "inner",
    )
    running_totals = [
        (F.col("_earlier")[name] + F.sum(name).over(range_window)).alias(
            f"{name}_so_far"
        )
        for name in columns
    ]
    return with_offsets.select(*df.columns, *running_totals)


def exact_quantiles(
    df: DataFrame, column: str, probabilities: Sequence[Fraction]
) -> list[Any]:
    """For each probability, return the smallest value with at least that fraction of non-null values at or below it.

    Value counts are range-partitioned. The partition totals locate each quantile, so only those partitions are
    searched. Returns an empty list if there are no non-null values.
    """
    value_counts = (
        df.filter(F.isnotnull(column)).groupBy(F.col(column).alias("value")).count()
    )
    partitioned = materialize(
        value_counts.repartitionByRange("value").withColumn(
            "range", F.spark_partition_id()
        )
    )
    range_sizes = sorted(
        collect_bounded(
            partitioned.groupBy("range").agg(F.sum("count")), MAX_RANGES, "ranges"
        )
    )
    if not range_sizes:
        return []
    range_ends = list(accumulate(size for _, size in range_sizes))
    targets = []
    for probability in probabilities:
        rank = math.ceil(probability * range_ends[-1])
        targets.append(
            next(
                (range_id, rank - end + size)
                for (range_id, size), end in zip(range_sizes, range_ends)
                if end >= rank
            )
        )
    target_ranges = partitioned.filter(
        F.col("range").isin([range_id for range_id, _ in targets])
    )
    cumulative_counts = target_ranges.withColumn(
        "reached", F.sum("count").over(Window.partitionBy("range").orderBy("value"))
    )
    quantile_exprs = [
        f"min(value) FILTER (WHERE range = {range_id} AND reached >= {rank})"
        for range_id, rank in targets
    ]
    return list(cumulative_counts.selectExpr(*quantile_exprs).first())
