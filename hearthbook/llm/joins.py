"""Skew-resistant joins and checkpointing of intermediate results."""

import threading
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthbook.llm.columns import temp_column_name, text_or_empty
from hearthbook.workspace import materialize, get_shuffle_partitions

SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_CLEANUP_LOCK = threading.Lock()
# Stack of config values saved by active contexts. Only the first entry is the session's original value.
_SAVED_CLEANUP_SETTING: list[str] = []


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Have Spark delete shuffle files as each write in this context finishes, without waiting for garbage collection.

    The setting is session-wide, so when contexts overlap, even across threads, the last one to exit restores it. A
    session created with the setting already enabled is unaffected.
    """
    with _CLEANUP_LOCK:
        _SAVED_CLEANUP_SETTING.append(spark.conf.get(SHUFFLE_CLEANUP_CONF))
        spark.conf.set(SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        with _CLEANUP_LOCK:
            spark.conf.set(SHUFFLE_CLEANUP_CONF, _SAVED_CLEANUP_SETTING.pop())


def checkpoint_and_free_shuffles(df: DataFrame) -> DataFrame:
    """Materialize `df` to shared storage and delete its upstream shuffle files."""
    with releasing_shuffles(df.sparkSession):
        return materialize(df)


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    salt_source_cols: Sequence[str],
    how: str = "left",
) -> DataFrame:
    """Null-safe join `lookup_df` to `df` on `key`, salting every key with a hash of `salt_source_cols`.

    There is one salt value per shuffle partition. Rows of `lookup_df` are replicated only for the salts their key
    actually uses, so rare keys add no overhead. `df` is scanned twice, once just for its keys.
    """
    salted_df, salt_col = _add_salt(df, salt_source_cols)
    replicated_df = _join(
        salted_df.select(key, salt_col).distinct(), lookup_df, [key], "inner"
    )
    return _join(salted_df, replicated_df, [key, salt_col], how).drop(salt_col)


def with_group_aggregates(
    df: DataFrame, key: str, salt_source_cols: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Add per-key aggregates to each row like a window function, but pre-aggregated and salted as in `salted_join`."""
    salted_df, salt_col = _add_salt(df, salt_source_cols)
    aggregated_df = salted_df.groupBy(key).agg(
        F.collect_set(salt_col).alias(salt_col), *aggregates
    )
    return _join(
        salted_df,
        aggregated_df.withColumn(salt_col, F.explode(salt_col)),
        [key, salt_col],
        "inner",
    ).drop(salt_col)


def _add_salt(df: DataFrame, salt_source_cols: Sequence[str]) -> tuple[DataFrame, str]:
    salt_col = temp_column_name()
    return (
        df.withColumn(
            salt_col,
            F.pmod(
                F.xxhash64(*salt_source_cols),
                F.lit(get_shuffle_partitions(df.sparkSession)),
            ),
        ),
        salt_col,
    )


def _join(
    left_df: DataFrame, right_df: DataFrame, join_keys: Sequence[str], how: str
) -> DataFrame:
    """Null-safe join on `join_keys`. Non-key columns of `right_df` overwrite same-named columns of `left_df`."""
    temp_names = {name: temp_column_name() for name in right_df.columns}
    joined_df = left_df.join(
        right_df.withColumnsRenamed(temp_names),
        [F.equal_null(name, temp_names[name]) for name in join_keys],
        how,
    )
    return joined_df.withColumns(
        {name: F.col(temp_names[name]) for name in temp_names if name not in join_keys}
    ).drop(*temp_names.values())


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select `doc_id`, `text`, and a `text_hash` that distinguishes different texts with the same id."""
    return docs.select(
        F.col("doc_id").cast("long"),
        F.xxhash64(text_or_empty()).alias("text_hash"),
        text_or_empty().alias("text"),
    )


def join_results(docs: DataFrame, results: DataFrame) -> DataFrame:
    """Join results computed from `select_keyed_texts` back to their source rows. Unmatched rows get nulls.

    Texts are hashed before the join, so the text column is only shuffled if it is used downstream.
    """
    join_keys = doc_id_col, text_hash_col = temp_column_name(), temp_column_name()
    keyed_df = docs.withColumns(
        {
            doc_id_col: F.col("doc_id").cast("long"),
            text_hash_col: F.xxhash64(text_or_empty()),
        }
    )
    deduplicated_df = results.withColumnsRenamed(
        {"doc_id": doc_id_col, "text_hash": text_hash_col}
    ).dropDuplicates(list(join_keys))
    return _join(keyed_df, deduplicated_df, join_keys, "left").drop(*join_keys)
