"""Job that populates the provider response cache for the merchants in the ledger."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from hearthbook.operators.enrichment import (
    SEARCH,
    find_cache_misses,
    cache_rows_from_first_responses,
)
from hearthbook.sources.warehouse import Warehouse
from hearthbook.workspace import job_scratch, materialized, run_concurrently


@job_scratch()
def fill_cache(
    warehouse: Warehouse,
    provider: str = SEARCH,
    fetch: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Cache one provider response for each uncached query that the ledger needs. Existing entries are never updated.

    `fetch` maps the cache misses to provider responses, for example through `ask_provider`; by default, responses are
    read from the `provider_responses` source table. Queries that remain unanswered are written to the
    `unanswered_queries/<provider>` table and returned.
    """
    cache = warehouse.feature_cache
    unanswered = warehouse.table(f"unanswered_queries/{provider}")
    with materialized(
        find_cache_misses(warehouse.ledger.read(), cache.read(), provider)
    ) as cache_misses:
        responses = (
            fetch(cache_misses)
            if fetch
            else warehouse.sources.table("provider_responses")
        )
        new_entries = cache_rows_from_first_responses(cache_misses, responses, provider)
        run_concurrently(
            warehouse.spark,
            lambda: cache.append(new_entries),
            lambda: unanswered.replace(
                cache_misses.join(
                    new_entries.selectExpr("cache_key AS query"), "query", "left_anti"
                )
            ),
        )
    return unanswered.read()
