"""Versioned Parquet tables with atomic commits."""

import re
import uuid
from collections.abc import Callable, Iterable, Sequence
from dataclasses import asdict, dataclass, field, replace
from typing import Any, NamedTuple
from urllib.parse import unquote

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hearthbook.errors import LostCheckpointError, NotFoundError
from hearthbook.operators.keyed import join_null_safe, bloom_prefilter
from hearthbook.operators.rows import create_empty_df
from hearthbook.sources.files import Location, VersionLog

_DATA_PREFIX = "data/"
# Marks a table's initial data as a Spark catalog table or view rather than a path.
CATALOG_PREFIX = "catalog:"


class MicroBatch(NamedTuple):
    """Identifies a micro-batch of a named stream. Tables skip batches already committed, making writes idempotent.

    `query_id` is the id that Spark stores in the stream's checkpoint. Batch numbers are scoped to it.
    """

    stream: str
    number: int
    query_id: str = ""


@dataclass(frozen=True)
class Version:
    """The table metadata stored in a version file."""

    number: int = 0
    schema: dict[str, Any] | None = None
    key: Sequence[str] = ()
    partition_by: Sequence[str] = ()
    sort_by: Sequence[str] = ()
    # Whole directories, plus the remaining files of partially superseded directories.
    paths: list[str] = field(default_factory=list)
    last_batches: dict[str, Sequence[Any]] = field(default_factory=dict)
    # Bucketed tables only: the bucket count, the change partitions, and the subset that supersedes earlier rows.
    buckets: int = 0
    changes: Sequence[str] = ()
    upserts: Sequence[str] = ()

    @classmethod
    def latest(cls, location: Location) -> "Version":
        log = VersionLog(location)
        return cls(**log.read(number)) if (number := log.latest_number()) else cls()

    def holds(self, batch: MicroBatch | None) -> bool:
        if batch is None or batch.stream not in self.last_batches:
            return False
        last_batch = MicroBatch(*self.last_batches[batch.stream])
        if last_batch.query_id != batch.query_id:
            raise LostCheckpointError(
                f"the table holds batches of {batch.stream} from query {last_batch.query_id}, not {batch.query_id}; "
                "restore the stream's checkpoint or use a new warehouse"
            )
        return last_batch.number >= batch.number


@dataclass(frozen=True)
class Table:
    """A single-writer, copy-on-write table backed by plain Parquet directories.

    Each write goes to a new directory and is then committed by a small version file that lists the active paths.
    A job that fails before the commit leaves the table unchanged, and files are never overwritten or deleted.
    Reads are plain scans. A write scans the existing keys, but shuffles and rewrites only the data its batch affects.

    Attributes:
        schema: The table schema. If unset, the schema of the incoming rows is used.
        key: The primary key columns, used by `insert_new` and `upsert`.
        partition_by: The partition columns.
        sort_by: The columns to sort each file by, so that filters on them can skip most Parquet pages.
        starts_from: The initial data: an existing Parquet path, or a table or view name prefixed with
            `CATALOG_PREFIX`. It is read in place, and missing columns are null.
    """

    location: Location
    schema: StructType | None = None
    key: Sequence[str] = ()
    partition_by: Sequence[str] = ()
    sort_by: Sequence[str] = ()
    starts_from: str | None = None

    is_bucketed = False

    @classmethod
    def open(cls, location: Location) -> "Table":
        """Open the table at `location` with the schema, key and layout of its latest version."""
        version = Version.latest(location)
        if not version.number or bool(version.buckets) != cls.is_bucketed:
            raise NotFoundError(
                f"no {'bucketed ' * cls.is_bucketed}table is stored at {location.path}"
            )
        return cls(
            location,
            StructType.fromJson(version.schema),
            version.key,
            version.partition_by,
            version.sort_by,
        )

    def exists(self) -> bool:
        """Return whether the table has initial data or has ever been written to."""
        return bool(self._current().paths)

    def read(self) -> DataFrame:
        """Return a snapshot of the table. Later writes are not visible in the returned DataFrame."""
        if self.schema is None:
            return Table.open(self.location).read()
        return self._scan(self._current().paths, self.schema)

    def matching(self, rows: DataFrame, columns: Sequence[str] = ()) -> DataFrame:
        """Return the existing rows that match `rows` on `columns` (default: the key). Evaluates `rows` twice."""
        return semi_join_on_keys(self.read(), rows, columns or self.key)

    def missing(self, rows: DataFrame) -> DataFrame:
        """Return the input rows whose key is not in the table. Evaluates the input keys twice."""
        return (
            anti_join_on_keys(
                rows, bloom_prefilter(self.read(), rows, self.key), self.key
            )
            if self.exists()
            else rows
        )

    def append(
        self,
        rows: DataFrame,
        batch: MicroBatch | None = None,
        check: Callable[[DataFrame], None] | None = None,
    ) -> None:
        """Append rows without deduplicating. `check` receives the written rows and can raise to abort the commit."""
        version = self._current()
        if version.holds(batch):
            return
        rows = self._conform(rows)
        data_dir = self._write(rows)
        if check:
            check(self._scan([data_dir], rows.schema))
        self._commit(
            replace(version, paths=[*version.paths, data_dir]), rows.schema, batch
        )

    def insert_new(self, rows: DataFrame) -> None:
        """Insert the rows whose key is not in the table yet. Keys must be unique and non-null."""
        self.append(self.missing(rows))

    def upsert(self, rows: DataFrame, batch: MicroBatch | None = None) -> None:
        """Insert rows, replacing existing rows with the same key. Keys must be unique; matching is null-safe.

        Files that contain replaced rows are rewritten without them. All other files are left untouched.
        """
        version = self._current()
        if version.holds(batch):
            return
        rows = self._conform(rows)
        paths, new_dir = version.paths, self._write(rows)
        keys_df = self._scan([new_dir], rows.schema).select(*self.key)
        if paths and (
            affected_files := self._files_holding(
                keys_df, self._scan(paths, rows.schema)
            )
        ):
            retained_df = join_null_safe(
                self._scan(sorted(affected_files), rows.schema),
                keys_df,
                self.key,
                "left_anti",
            )
            paths = [
                *self._without(affected_files, paths, rows.schema),
                self._write(retained_df),
            ]
        self._commit(replace(version, paths=[*paths, new_dir]), rows.schema, batch)

    def replace(self, rows: DataFrame) -> None:
        """Overwrite the table with `rows`, which may be derived from the table itself."""
        version = self._current()
        rows = self._conform(rows)
        self._commit(replace(version, paths=[self._write(rows)]), rows.schema)

    def replace_partition(self, rows: DataFrame, partition_value: str) -> None:
        """Overwrite one partition with the input rows whose first partition column equals `partition_value`."""
        version = self._current()
        column = self.partition_by[0]
        rows = self._conform(rows).filter(F.col(column) == partition_value)
        old_files = {
            file
            for file in self._files(version.paths, rows.schema)
            if f"/{column}={partition_value}/" in unquote(file)
        }
        paths = [
            *self._without(old_files, version.paths, rows.schema),
            self._write(rows),
        ]
        self._commit(replace(version, paths=paths), rows.schema)

    def compact(self) -> None:
        """Rewrite the table into a single directory to speed up reads after many small writes."""
        self.replace(self.read())

    def unused_paths(self) -> list[str]:
        """List paths orphaned by old versions and failed writes. Delete them only while no job is running."""
        paths = self._current().paths
        active_dirs = {
            _get_data_dir(path) for path in paths if path.startswith(_DATA_PREFIX)
        }
        unused_dirs = {
            _DATA_PREFIX + name for name in (self.location / _DATA_PREFIX).child_names()
        } - active_dirs
        unused_files = self._files(
            sorted(active_dirs - set(paths)), self.read().schema
        ) - set(paths)
        return [self._path(path) for path in sorted(unused_dirs | unused_files)]

    def _current(self) -> Version:
        version = Version.latest(self.location)
        source = self.starts_from
        if version.number or not source:
            return version
        return Version(
            paths=[
                (
                    source
                    if source.startswith(CATALOG_PREFIX)
                    else Location(self.location.spark, source).uri()
                )
            ]
        )

    def _commit(
        self, version: Version, schema: StructType, batch: MicroBatch | None = None
    ) -> None:
        batches = version.last_batches | ({batch.stream: batch} if batch else {})
        layout = {
            "key": self.key,
            "partition_by": self.partition_by,
            "sort_by": self.sort_by,
        }
        # Spark always reads Parquet columns as nullable, regardless of their nullability at write time.
        read_schema = schema.toNullable().jsonValue()
        next_version = replace(
            version,
            number=version.number + 1,
            schema=read_schema,
            last_batches=batches,
            **layout,
        )
        VersionLog(self.location).publish(next_version.number, asdict(next_version))

    def _files_holding(self, keys_df: DataFrame, stored_df: DataFrame) -> set[str]:
        stored_df = stored_df.select(
            *self.key, F.col("_metadata.file_path").alias("_file")
        )
        for column in set(self.partition_by) & set(self.key):
            partition_values = [
                value for (value,) in keys_df.select(column).distinct().collect()
            ]
            stored_df = stored_df.filter(
                F.col(column).isin(partition_values) | F.isnull(column)
            )
        matched_df = join_null_safe(
            bloom_prefilter(stored_df, keys_df, self.key),
            keys_df,
            self.key,
            "left_semi",
        )
        return self._as_listed(
            uri for (uri,) in matched_df.select("_file").distinct().collect()
        )

    def _without(
        self, excluded_files: set[str], paths: list[str], schema: StructType
    ) -> list[str]:
        """Return `paths` without `excluded_files`, expanding each affected directory into its remaining files."""
        parents = {
            file[: slash.start()]
            for file in excluded_files
            for slash in re.finditer("/", file)
        }
        expanded_files = self._files(
            [path for path in paths if path in parents], schema
        )
        return [
            path
            for path in [*paths, *sorted(expanded_files)]
            if path not in parents and path not in excluded_files
        ]

    def _files(self, paths: list[str], schema: StructType) -> set[str]:
        return self._as_listed(self._scan(paths, schema).inputFiles())

    def _as_listed(self, uris: Iterable[str]) -> set[str]:
        """Normalize file URIs, making those under the table root relative so that the table can be moved or copied."""
        root = f"{self.location.uri()}/"
        return {
            unquote(uri).replace(":///", ":/", 1).removeprefix(root) for uri in uris
        }

    def _path(self, path: str) -> str:
        return (self.location / path).path if path.startswith(_DATA_PREFIX) else path

    def _locations(self, paths: list[str]) -> list[Location]:
        return [
            Location(self.location.spark, self._path(path))
            for path in paths
            if not path.startswith(CATALOG_PREFIX)
        ]

    def _conform(self, rows: DataFrame) -> DataFrame:
        return rows.select(self.schema.names).to(self.schema) if self.schema else rows

    def _write(self, rows: DataFrame) -> str:
        # Use a Hive-style partition name so that partition discovery works across all directories in a single scan.
        data_dir = f"{_DATA_PREFIX}write=v{uuid.uuid4().hex}"
        rows = (
            rows.sortWithinPartitions(*self.partition_by, *self.sort_by)
            if self.sort_by
            else rows
        )
        rows.write.partitionBy(*self.partition_by).parquet(self._path(data_dir))
        return data_dir

    def _scan(self, paths: list[str], schema: StructType) -> DataFrame:
        if not paths:
            return create_empty_df(self.location.spark, schema)
        if paths[0].startswith(CATALOG_PREFIX):
            catalog_df = self.location.spark.table(
                paths[0].removeprefix(CATALOG_PREFIX)
            )
            return catalog_df.to(schema).union(self._scan(paths[1:], schema))
        reader = self.location.spark.read.schema(schema)
        resolved_paths = [self._path(path) for path in paths]
        if not self.partition_by:
            return reader.parquet(*resolved_paths)
        return (
            reader.option("basePath", self._path(_DATA_PREFIX))
            .parquet(*resolved_paths)
            .select(schema.names)
        )


def semi_join_on_keys(
    stored_df: DataFrame, rows: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Return the rows of `stored_df` that match `rows` on `columns`. A Bloom prefilter keeps the shuffle small."""
    return join_null_safe(
        bloom_prefilter(stored_df, rows, columns),
        rows.select(*columns),
        columns,
        "left_semi",
    )


def anti_join_on_keys(
    rows: DataFrame, stored_df: DataFrame, key_columns: Sequence[str]
) -> DataFrame:
    """Return the input rows whose key does not appear in `stored_df`."""
    return rows.join(
        stored_df.select(*key_columns).distinct(), list(key_columns), "left_anti"
    )


def _get_data_dir(path: str) -> str:
    return _DATA_PREFIX + path.removeprefix(_DATA_PREFIX).partition("/")[0]
