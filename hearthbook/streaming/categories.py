"""Categorization streams: merge provider responses into the feature cache and score new ledger rows."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from hearthbook.operators.enrichment import CACHE_KEY, merge_responses
from hearthbook.operators.examples import SCORING_COLUMNS
from hearthbook.plans.scoring import Scorer
from hearthbook.schemas import PROVIDER_RESPONSES
from hearthbook.sources.bucketed import BucketedTable
from hearthbook.sources.table import MicroBatch, Table
from hearthbook.sources.warehouse import Warehouse
from hearthbook.streaming.runner import start_stream
from hearthbook.workspace import materialize


def fetch_log(warehouse: Warehouse) -> Table:
    """Return the deduplicated response log, bucketed by cache key so that key lookups avoid a full scan."""
    return BucketedTable(warehouse.location("fetch_log"), PROVIDER_RESPONSES, CACHE_KEY)


def stream_provider_answers(
    responses: DataFrame, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Merge provider responses into the feature cache field by field, and timestamp the changed rows.

    Each response is logged once, and keys with new responses are merged from their full history, so duplicate and
    out-of-order responses do not affect the result. The log is written last, so a failure between writes loses no data.
    """
    log_table = fetch_log(warehouse)
    cache_table = warehouse.feature_cache

    def process_batch(batch_df: DataFrame, batch: MicroBatch) -> None:
        logged_df = materialize(
            log_table.matching(batch_df.select(*CACHE_KEY).distinct())
        )
        new_df = materialize(
            batch_df.dropDuplicates(["fetch_id"]).join(
                logged_df, "fetch_id", "left_anti"
            )
        )
        keys_df = new_df.select(*CACHE_KEY).distinct()
        history_df = new_df.unionByName(
            logged_df.join(keys_df, list(CACHE_KEY), "left_semi")
        )
        cache_table.upsert(
            merge_responses(cache_table.matching(keys_df), history_df), batch
        )
        log_table.append(new_df, batch)

    return start_stream(responses, warehouse, "answer_stream", process_batch, interval)


def stream_predictions(
    ledger_rows: DataFrame, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Categorize incoming ledger rows with the latest model as of stream startup, deduplicating by id."""
    scorer = Scorer.latest(warehouse)
    table = warehouse.predictions

    def process_batch(batch_df: DataFrame, batch: MicroBatch) -> None:
        new_df = materialize(table.missing(batch_df.dropDuplicates(["id"])))
        table.append(scorer.predict(new_df, warehouse.lookups()), batch)

    return start_stream(
        ledger_rows.select(*SCORING_COLUMNS),
        warehouse,
        "prediction_stream",
        process_batch,
        interval,
    )
