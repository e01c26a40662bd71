"""Bucketed tables for uniformly distributed keys, such as hashed ids, where any batch would otherwise touch every file.

Three built-in Spark mechanisms keep the cost of a write proportional to the batch size:

- **Bucketing.** Each write is appended as a partition of one bucketed Spark table, so all versions of a row land in
  the same bucket. Joins on the key, including the anti join that drops superseded rows, never shuffle stored data.
- **Data skipping.** The keys of a small batch are pushed down to the scan. Spark prunes the other buckets, and
  Parquet Bloom filters skip the row groups that contain none of the keys.
- **Sorted files.** Rows are sorted by `sort_by` within each bucket, so a date range scan skips unrelated row groups.
"""

import hashlib
import math
import threading
import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthbook.operators.keyed import bloom_prefilter
from hearthbook.sources.files import Location
from hearthbook.sources.table import (
    MicroBatch,
    Table,
    Version,
    semi_join_on_keys,
    anti_join_on_keys,
)
from hearthbook.workspace import get_shuffle_partitions

BUCKET_BYTES = 256 * 2**20
MAX_BUCKETS = 100_000
# A batch with more keys would hit most row groups anyway, so it uses a Bloom prefilter instead of predicate pushdown.
MAX_PUSHED_KEYS = 5_000

_CHANGES = "changes"
_HASH = "_key_hash"
_CHANGE = "_change"
# About 40 bits per key, so that a row group can still be skipped when probed with thousands of absent keys.
_BLOOM_FILTER_OPTIONS = {
    f"parquet.bloom.filter.enabled#{_HASH}": "true",
    f"parquet.bloom.filter.fpp#{_HASH}": 1e-6,
    f"parquet.bloom.filter.candidates.number#{_HASH}": 12,
    "parquet.bloom.filter.adaptive.enabled": "true",
    "parquet.bloom.filter.max.bytes": 2**21,
}
# CREATE TABLE IF NOT EXISTS is not atomic in Spark, so two threads reading the same table could race.
_REGISTRATION_LOCK = threading.Lock()


def open_table(location: Location) -> Table:
    """Open the table at `location`, detecting whether it is bucketed."""
    return (BucketedTable if Version.latest(location).buckets else Table).open(location)


@dataclass(frozen=True)
class BucketedTable(Table):
    """A merge-on-read `Table` whose upserts write only the incoming rows. Requires a `schema` and a `key`.

    Superseded rows stay on disk until `compact`, and reads hold each bucket's upserted keys in memory, so compact
    periodically. Initial data is read in place until the first upsert, which rewrites it into buckets once.

    Attributes:
        buckets: The number of buckets. If unset, it is derived from the table size on every full rewrite.
        row_group_rows: The maximum rows per row group and Bloom filter, which sets the smallest unit a lookup reads.
    """

    buckets: int | None = None
    row_group_rows: int = 2**18

    is_bucketed = True

    def exists(self) -> bool:
        return bool(self._current().buckets) or super().exists()

    def read(self) -> DataFrame:
        return self._rows(self._current())

    def matching(self, rows: DataFrame, columns: Sequence[str] = ()) -> DataFrame:
        version = self._current()
        if not version.changes or set(columns or self.key) != set(self.key):
            return super().matching(rows, columns)
        matched_df = self._join(
            self._candidates(version, rows), self._hashed(rows), "left_semi"
        )
        return semi_join_on_keys(
            self._scan(version.paths, self.schema), rows, self.key
        ).union(self._live(matched_df, version))

    def missing(self, rows: DataFrame) -> DataFrame:
        version, missing_df = self._current(), rows
        if version.changes:
            missing_df = self._join(
                self._hashed(rows), self._candidates(version, rows), "left_anti"
            ).drop(_HASH)
        if version.paths:
            missing_df = anti_join_on_keys(
                missing_df,
                bloom_prefilter(self._scan(version.paths, self.schema), rows, self.key),
                self.key,
            )
        return missing_df

    def append(
        self,
        rows: DataFrame,
        batch: MicroBatch | None = None,
        check: Callable[[DataFrame], None] | None = None,
    ) -> None:
        version = self._current()
        if version.holds(batch):
            return
        new_version = self._extended(version, rows)
        if check:
            check(
                self._rows(
                    Version(
                        buckets=new_version.buckets,
                        changes=new_version.changes[len(version.changes) :],
                    )
                )
            )
        self._commit(new_version, self.schema, batch)

    def upsert(self, rows: DataFrame, batch: MicroBatch | None = None) -> None:
        """Append rows that supersede existing rows with the same key. Keys must be unique; matching is null-safe."""
        version = self._current()
        if version.holds(batch):
            return
        new_version = self._extended(version, rows)
        if (new_changes := new_version.changes[len(version.changes) :]) and (
            version.changes or version.paths
        ):
            new_version = replace(
                new_version, upserts=[*version.upserts, *new_changes], paths=[]
            )
            if version.paths:
                new_version = self._extended(
                    new_version, self._scan(version.paths, self.schema), rank=0
                )
        self._commit(new_version, self.schema, batch)

    def replace(self, rows: DataFrame) -> None:
        version = self._current()
        empty_version = replace(
            version,
            paths=[],
            changes=[],
            upserts=[],
            buckets=self._fitting_buckets(version),
        )
        self._commit(self._extended(empty_version, rows), self.schema)

    def unused_paths(self) -> list[str]:
        changes_dir = self.location / _CHANGES
        in_use = {self._folder(change).path for change in self._current().changes}
        all_paths = {
            (changes_dir / name).path
            for name in changes_dir.child_names()
            if name.startswith(_CHANGE)
        }
        return [*sorted(all_paths - in_use), *super().unused_paths()]

    def _rows(self, version: Version) -> DataFrame:
        unbucketed_df = self._scan(version.paths, self.schema)
        return (
            unbucketed_df.union(self._live(self._stored(version), version))
            if version.changes
            else unbucketed_df
        )

    def _live(self, stored_df: DataFrame, version: Version) -> DataFrame:
        """Drop rows that are superseded by a later upsert within `stored_df`."""
        if version.upserts:
            upserts_df = stored_df.filter(F.col(_CHANGE).isin(*version.upserts)).hint(
                "shuffle_hash"
            )
            stored_df = self._join(
                stored_df, upserts_df, "left_anti", f"{_CHANGE} < _other{_CHANGE}"
            )
        return stored_df.select(self.schema.names)

    def _candidates(self, version: Version, rows: DataFrame) -> DataFrame:
        """Return all stored row versions for the keys in `rows`, possibly with a few false positives."""
        hashes = [
            f"{value}L"
            for (value,) in self._hashed(rows)
            .select(_HASH)
            .distinct()
            .take(MAX_PUSHED_KEYS + 1)
        ]
        if len(hashes) > MAX_PUSHED_KEYS:
            return bloom_prefilter(self._stored(version), self._hashed(rows), [_HASH])
        return self._stored(version).filter(
            f"{_HASH} IN ({', '.join(hashes)})" if hashes else "false"
        )

    def _join(
        self, rows: DataFrame, other: DataFrame, how: str, also: str = "true"
    ) -> DataFrame:
        """Equi-join on the hash only, as bucketing requires. Range predicates keep the key out of the join keys."""
        key_expr = f"struct({', '.join(f'`{name}`' for name in self.key)})"
        alias_exprs = [
            f"{name} AS _other{name}"
            for name in (_HASH, _CHANGE)
            if name in other.columns
        ]
        condition = f"{_HASH} = _other{_HASH} AND {key_expr} >= _other_key AND {key_expr} <= _other_key AND {also}"
        return rows.join(
            other.selectExpr(*alias_exprs, f"{key_expr} AS _other_key"),
            F.expr(condition),
            how,
        )

    def _hashed(self, rows: DataFrame) -> DataFrame:
        return rows.withColumn(
            _HASH,
            F.xxhash64(
                *[F.col(name).cast(self.schema[name].dataType) for name in self.key]
            ),
        )

    def _extended(
        self, version: Version, rows: DataFrame, rank: int | None = None
    ) -> Version:
        """Write `rows`, if any, as a new change partition and return the updated version. Change ids sort by rank."""
        version = replace(
            version, buckets=version.buckets or self._fitting_buckets(version)
        )
        change = (
            f"v{version.number + 1 if rank is None else rank:012d}-{uuid.uuid4().hex}"
        )
        # Repartition by bucket id: one file per bucket, and few tasks for a small batch regardless of the bucket count.
        bucket_id = F.pmod(F.hash(_HASH), F.lit(version.buckets))
        bucketed_df = (
            self._hashed(self._conform(rows))
            .repartition(bucket_id)
            .withColumn(_CHANGE, F.lit(change))
        )
        # Start with the ordering that Spark's writer requires, or it would re-sort the rows.
        bucketed_df.sortWithinPartitions(
            _CHANGE, bucket_id, *self.sort_by
        ).write.insertInto(self._registered(version.buckets))
        return (
            replace(version, changes=[*version.changes, change])
            if self._folder(change).exists()
            else version
        )

    def _fitting_buckets(self, version: Version) -> int:
        spark = self.location.spark
        locations = [
            *self._locations(version.paths),
            *map(self._folder, version.changes),
        ]
        buckets_by_size = math.ceil(
            sum(location.size() for location in locations) / BUCKET_BYTES
        )
        buckets_by_cores = min(
            spark.sparkContext.defaultParallelism, get_shuffle_partitions(spark)
        )
        return self.buckets or min(max(buckets_by_size, buckets_by_cores), MAX_BUCKETS)

    def _stored(self, version: Version) -> DataFrame:
        """Read all rows in the version's change partitions, including superseded rows."""
        spark = self.location.spark
        table_name = self._registered(version.buckets)
        partition_specs = " ".join(
            f"PARTITION ({_CHANGE} = '{change}')" for change in version.changes
        )
        spark.sql(f"ALTER TABLE {table_name} ADD IF NOT EXISTS {partition_specs}")
        return spark.table(table_name).filter(F.col(_CHANGE).isin(*version.changes))

    def _registered(self, buckets: int) -> str:
        """Register an external table over the changes and return its name. Bucketing requires a catalog table."""
        options = _BLOOM_FILTER_OPTIONS | {
            "parquet.block.row.count.limit": self.row_group_rows
        }
        escaped_uri = (
            (self.location / _CHANGES).uri().replace("\\", "\\\\").replace("'", "\\'")
        )
        ddl = f"""
            ({self.schema.toDDL()}, {_HASH} bigint, {_CHANGE} string) USING parquet
            OPTIONS ({", ".join(f"'{option}' = '{value}'" for option, value in options.items())})
            PARTITIONED BY ({_CHANGE}) CLUSTERED BY ({_HASH}) INTO {buckets} BUCKETS LOCATION '{escaped_uri}'
        """
        table_name = f"spark_catalog.default.hearthbook_{hashlib.sha256(ddl.encode()).hexdigest()[:32]}"
        with _REGISTRATION_LOCK:
            self.location.spark.sql(f"CREATE TABLE IF NOT EXISTS {table_name} {ddl}")
        return table_name

    def _folder(self, change: str) -> Location:
        return self.location / _CHANGES / f"{_CHANGE}={change}"
