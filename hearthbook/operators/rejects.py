"""Shared schemas and helpers for records rejected during ingestion."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthbook.schemas import INT, LONG, STRING, make_struct

REJECTS_SCHEMA = make_struct(
    source=STRING, run_id=LONG, item=STRING, position=INT, reason=STRING, content=STRING
)
REJECT_KEY = ("source", "run_id", "item", "position", "reason")
# The equivalent schema and key for runs identified by file path.
FILE_REJECTS_SCHEMA = make_struct(
    source=STRING, path=STRING, item=STRING, position=INT, reason=STRING, content=STRING
)
FILE_REJECT_KEY = ("path", "item", "position", "reason")

# Reject reasons for transactions and balances, in priority order: the first missing required value is reported.
# Runs are rejected with 'start_date', 'unreadable' (invalid JSON) or 'unusable' (valid JSON with the wrong structure).
MISSING_VALUE_REASONS = (
    "account",
    "identifier",
    "date",
    "description",
    "amount",
    "currency",
)


def build_null_checks(**columns: Sequence[str]) -> dict[str, str]:
    """Map each reject reason to a SQL null check on its required columns, in `MISSING_VALUE_REASONS` order."""
    return {
        reason: " OR ".join(f"{column} IS NULL" for column in columns[reason])
        for reason in sorted(columns, key=MISSING_VALUE_REASONS.index)
    }


def to_rejects(
    df: DataFrame,
    source: str,
    item_type: str,
    content: Column | str,
    position_col: str | None = None,
    run_id: str = "scrape_id",
) -> DataFrame:
    """Convert rows with a non-null `problem` to reject records.

    `item_type` names what was rejected (a run, transaction or balance), `position_col` holds its position within
    the run, and `content` is its raw text, kept so that the record can be repaired.
    """
    return (
        df.filter("problem IS NOT NULL")
        .select(
            F.lit(source),
            run_id,
            F.lit(item_type),
            position_col or F.lit(0),
            "problem",
            content,
        )
        .toDF(*REJECTS_SCHEMA.names)
    )


def summarize_rejects(rejects: DataFrame) -> DataFrame:
    """Count rejected items and distinct runs by source, item type and reason."""
    counts = F.expr("count(*) AS item_count"), F.expr(
        "count(DISTINCT run_id) AS run_count"
    )
    return rejects.groupBy("source", "item", "reason").agg(*counts)
