"""Helpers for building small test corpora. All texts are synthetic."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import frame

DOCS_SCHEMA = "doc_id long, text string"

# Column names that the operators use internally.
INTERNAL_COLUMN_NAMES = (
    "block",
    "bucket",
    "text_hash",
    "twins",
    "cell",
    "shingle",
    "holder",
    "row",
    "label",
    "count",
    "a.b",
)


def documents(spark: SparkSession, texts: dict | list) -> DataFrame:
    """Create a documents DataFrame from an id-to-text dict or a list of (id, text) pairs."""
    return frame(
        spark, DOCS_SCHEMA, list(texts.items()) if isinstance(texts, dict) else texts
    ).coalesce(2)


def with_conflicting_columns(df: DataFrame, *output_columns: str) -> DataFrame:
    """Add columns with the sentinel value 'mine' whose names collide with the internal and given output columns."""
    return df.withColumns(
        dict.fromkeys([*INTERNAL_COLUMN_NAMES, *output_columns], F.lit("mine"))
    )


def assert_columns_preserved(rows: list) -> None:
    assert rows and all(
        row[name] == "mine" for row in rows for name in INTERNAL_COLUMN_NAMES
    )


def generate_prose(seed: int, length: int) -> str:
    """Generate sentences of random pseudo-words and stop words. Different seeds share no long n-grams."""
    rng = random.Random(seed)

    def random_word() -> str:
        if rng.random() < 0.3:
            return rng.choice(["the", "of", "and", "to", "a", "in", "is", "that"])
        return "".join(
            rng.choices(
                ["ter", "on", "al", "re", "min", "sta", "lo", "ven", "de", "por", "is"],
                k=3,
            )
        )

    return " ".join(
        random_word() + "." * (position % 12 == 11 or position == length - 1)
        for position in range(length)
    )
