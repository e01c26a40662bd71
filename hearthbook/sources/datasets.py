"""Content-addressed CSV snapshots of training data."""

import re
import uuid
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hearthbook.operators.profiling import fingerprint
from hearthbook.operators.rows import create_empty_df
from hearthbook.sources.files import Location

# Percent-encoding keeps each row on one line, so large files stay splittable,
# and ensures that no string value collides with the null marker.
_ESCAPES = (("%", "%25"), ("\n", "%0A"), ("\r", "%0D"), ("\0", "%00"))
_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "nullValue": "%NULL",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "FAILFAST",
}


@dataclass(frozen=True)
class DatasetStore:
    """Stores snapshots in `<location>/<dataset id>/<attempt>/`. Attempts without a `_SUCCESS` marker are ignored."""

    location: Location
    schema: StructType

    def write(self, df: DataFrame) -> str:
        """Write a snapshot unless an identical one already exists, and return its dataset id."""
        df = df.select(self.schema.names)
        dataset_id = fingerprint(df).first()["fingerprint"]
        if not self.contains(dataset_id):
            attempt_dir = self.location / dataset_id / uuid.uuid4().hex
            _replace_in_string_columns(df, _ESCAPES).write.options(**_CSV_OPTIONS).csv(
                attempt_dir.path
            )
        return dataset_id

    def contains(self, dataset_id: str) -> bool:
        return self._finished_attempt(dataset_id) is not None

    def read(self, dataset_id: str) -> DataFrame:
        """Read a snapshot exactly as it was written. Return an empty DataFrame for an unknown id."""
        spark = self.location.spark
        attempt_dir = self._finished_attempt(dataset_id)
        if attempt_dir is None:
            return create_empty_df(spark, self.schema)
        df = (
            spark.read.schema(self.schema).options(**_CSV_OPTIONS).csv(attempt_dir.path)
        )
        return _replace_in_string_columns(
            df, [(code, character) for character, code in reversed(_ESCAPES)]
        )

    def _finished_attempt(self, dataset_id: str) -> Location | None:
        if not re.fullmatch("[0-9a-f]+", dataset_id):
            return None
        dataset_dir = self.location / dataset_id
        attempt_dirs = (dataset_dir / name for name in dataset_dir.child_names())
        return next(
            (
                attempt_dir
                for attempt_dir in attempt_dirs
                if (attempt_dir / "_SUCCESS").exists()
            ),
            None,
        )


def _replace_in_string_columns(
    df: DataFrame, replacements: Iterable[tuple[str, str]]
) -> DataFrame:
    columns = {name: F.col(name) for name, dtype in df.dtypes if dtype == "string"}
    for old, new in replacements:
        columns = {
            name: F.replace(column, F.lit(old), F.lit(new))
            for name, column in columns.items()
        }
    return df.withColumns(columns)
