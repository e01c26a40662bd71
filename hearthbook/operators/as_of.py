"""Skew-tolerant as-of join that matches each row to the previous, next or nearest state with the same key.

Rows and states are unioned, then sorted by key and time into evenly sized range partitions, so a hot key, or even a
single timestamp of one, can span several partitions. The last state is forward-filled within each partition. Rows at
the start of a partition then take the last state of the preceding partitions, from a lookup with one row per partition.
Each table is shuffled once, and no row is joined to more than one state. A forward join reverses the time order, and a
nearest join runs in both directions.
"""

from collections.abc import Iterator, Sequence
from datetime import timedelta

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hearthbook.errors import ConfigError
from hearthbook.functions.columns import as_column
from hearthbook.operators.ranking import sort_rows
from hearthbook.operators.rows import require_columns
from hearthbook.workspace import materialize, distribute_package

BACKWARD, FORWARD, NEAREST = DIRECTIONS = "backward", "forward", "nearest"


def join_as_of(
    rows: DataFrame,
    states: DataFrame,
    key: Sequence[str],
    time_col: str,
    state_time_col: str,
    prefer: Sequence[Column | str] = (),
    inclusive: bool = True,
    direction: str = BACKWARD,
    tolerance: timedelta | float | None = None,
) -> DataFrame:
    """Left-join each row to the latest state with the same `key` at or before its time, adding the non-key columns.

    With `direction="forward"` the match is the earliest state at or after the row's time; with `"nearest"` it is the
    closest state, and ties go to the earlier one. States further away than `tolerance` are ignored.

    `time_col` and `state_time_col` are the time columns of `rows` and `states`. Exact time matches are allowed only if
    `inclusive` is set. Ties between states with the same time go to the first in ascending order of `prefer`. Null keys
    and times never match, and unmatched rows get nulls.
    """
    if direction not in DIRECTIONS:
        raise ConfigError(
            f"unknown direction {direction!r}; known are {list(DIRECTIONS)}"
        )
    require_columns(rows, [*key, time_col])
    require_columns(states, [*key, state_time_col])
    state_columns = [name for name in states.columns if name not in key]
    if duplicate_columns := sorted(set(state_columns) & set(rows.columns)):
        raise ConfigError(
            f"both tables have the columns {duplicate_columns}; rename them in one"
        )

    def to_events(
        df: DataFrame, event_time_col: str, struct_name: str, *extra_columns: Column
    ) -> DataFrame:
        return df.select(
            F.struct(*key).alias("key"),
            F.col(event_time_col).alias("at"),
            F.struct("*").alias(struct_name),
            *extra_columns,
        )

    def time_distance(state: Column) -> Column:
        return F.abs(F.col(time_col) - state[state_time_col])

    tiebreaker = F.struct(*map(as_column, prefer or [state_time_col])).alias(
        "preference"
    )
    state_events = to_events(
        states.dropna(subset=[*key, state_time_col]),
        state_time_col,
        "state",
        tiebreaker,
    )
    matched = rows
    sides = (BACKWARD, FORWARD) if direction == NEAREST else (direction,)
    for side in sides:
        events = state_events.unionByName(
            to_events(matched, time_col, "row"), allowMissingColumns=True
        )
        matched = _with_adjacent_state(events, key, side, inclusive)

    state, *candidates = (F.col(f"_{side}") for side in sides)
    for candidate in candidates:
        state = F.coalesce(
            F.when(time_distance(candidate) < time_distance(state), candidate),
            state,
            candidate,
        )
    if tolerance is not None:
        state = F.when(time_distance(state) <= F.lit(tolerance), state)
    return matched.select(
        *rows.columns, *[state[name].alias(name) for name in state_columns]
    )


def _with_adjacent_state(
    events: DataFrame, key: Sequence[str], side: str, inclusive: bool
) -> DataFrame:
    """Return the rows in `events`, each with the closest state in direction `side` as the struct column `_<side>`."""
    time_order = (
        F.asc_nulls_first("at") if side == BACKWARD else F.desc_nulls_first("at")
    )
    sorted_events = sort_rows(
        events,
        [
            "key",
            time_order,
            F.isnull("state" if inclusive else "row"),
            F.desc("preference"),
        ],
    )
    partitioned = sorted_events.select(
        F.spark_partition_id().alias("range"), "row", "state"
    )
    distribute_package(events.sparkSession)
    filled = materialize(
        partitioned.mapInArrow(_forward_fill, partitioned.schema.toNullable())
    )

    # The unpartitioned window and the broadcast are safe: they hold at most one row per shuffle partition.
    preceding_partitions = Window.orderBy("range").rowsBetween(
        Window.unboundedPreceding, -1
    )
    carryover_states = filled.filter("row IS NULL").select(
        "range", F.last("state", True).over(preceding_partitions).alias("handed_on")
    )
    state = F.coalesce("state", "handed_on")
    key_matches = F.struct(*[state[name] for name in key]) == F.struct(
        *[F.col("row")[name] for name in key]
    )
    matched = filled.filter("row IS NOT NULL").join(
        F.broadcast(carryover_states), "range"
    )
    return matched.select("row.*", F.when(key_matches, state).alias(f"_{side}"))


def _forward_fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Forward-fill states onto a partition's rows, ignoring keys, then emit its last state with a null `row`."""
    last_record = None
    for batch in batches:
        partition_ids, rows, states = batch.columns
        states = pa.concat_arrays(
            [
                (
                    pa.nulls(1, states.type)
                    if last_record is None
                    else last_record["state"]
                ),
                states,
            ]
        )
        states = states.take(
            pc.fill_null_forward(
                pc.if_else(states.is_valid(), pa.arange(0, len(states)), None)
            )[1:]
        )
        yield pa.record_batch([partition_ids, rows, states], batch.column_names).filter(
            rows.is_valid()
        )
        last_record = pa.record_batch(
            [partition_ids[-1:], pa.nulls(1, rows.type), states[-1:]],
            batch.column_names,
        )
    if last_record is not None:
        yield last_record
