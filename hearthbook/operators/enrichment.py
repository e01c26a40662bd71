"""Enrichment with business names and types from lookup providers. Each query is fetched once, then served from cache."""

import json
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from datetime import datetime
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthbook.errors import ConfigError
from hearthbook.functions.text import search_query, strip_town_suffix
from hearthbook.operators.keyed import first_per_key, join_null_safe
from hearthbook.operators.rules import RuleBook, first_matching_rule
from hearthbook.schemas import (
    FEATURE_CACHE,
    LONG,
    PROVIDER_RESULT,
    PROVIDER_RESPONSES,
    TIMESTAMP,
    make_struct,
)
from hearthbook.workspace import materialize

SEARCH, PLACES = "search", "places"
# Maps each provider to the function that builds its query from a merchant description.
QUERY_BUILDERS = {SEARCH: search_query, PLACES: F.col}
CACHE_KEY = ("provider", "cache_key")
FETCH_ORDER = ("fetched_at", "fetch_id")

# Cache schema written by jobs. The lineage columns describe a row's source responses and are null for older rows.
CACHE_LINEAGE_SCHEMA = make_struct(
    FEATURE_CACHE, fetch_count=LONG, last_fetched_at=TIMESTAMP, last_fetch_id=LONG
)

FLAT_RESPONSE_EXPRS = (
    "knowledge_graph.title AS graph_title",
    "knowledge_graph.type AS graph_type",
    "get(organic_results, 0).title AS first_title",
    "coalesce(array_size(organic_results), 0) AS result_count",
    "place_results.title AS place_title",
    "place_results.type AS place_type",
)


@dataclass(frozen=True)
class ProviderResults:
    """Cached provider results, with raw responses as a fallback for cache misses."""

    cache: DataFrame
    responses: DataFrame

    def of(self, provider: str, *fields: str) -> DataFrame:
        """Return one row per `cache_key` with its `source` and the SQL expressions `fields` evaluated on its result.

        A cached result takes precedence even if it is empty ('cache'). Otherwise the first response is used ('fetch').
        """
        matches_provider = F.col("provider") == provider
        cached = self.cache.where(matches_provider).selectExpr(
            "cache_key", "'cache' AS source", *fields
        )
        fetched = self.responses.where(matches_provider).selectExpr(
            "cache_key", "'fetch' AS source", *fields, *FETCH_ORDER
        )
        candidates = cached.unionByName(fetched, allowMissingColumns=True)
        return first_per_key(
            candidates, ["cache_key"], [F.expr("source != 'cache'"), *FETCH_ORDER]
        ).drop(*FETCH_ORDER)


def with_business_info(
    rows: DataFrame,
    answers: ProviderResults,
    rules: RuleBook,
    column: str = "description",
) -> DataFrame:
    """Add the search `query` for a text column, the `source` of its result, and the business `name` and `type`.

    A type rule that matches the query overrides the provider's type, and applies even when there is no result.
    """
    search_results = answers.of(
        SEARCH,
        "coalesce(get(organic_results, 0).title, knowledge_graph.title) AS name",
        "nvl2(knowledge_graph.title, knowledge_graph.type, NULL) AS provider_type",
    ).withColumnRenamed("cache_key", "query")
    business_type = strip_town_suffix(
        F.coalesce(
            first_matching_rule(rules.of("name_type"), "query")["replacement"],
            "provider_type",
        )
    )
    return (
        join_null_safe(
            rows.withColumn("query", search_query(column)), search_results, ["query"]
        )
        .withColumns(
            {"source": F.expr("coalesce(source, 'none')"), "type": business_type}
        )
        .drop("provider_type")
    )


def with_place(
    rows: DataFrame, answers: ProviderResults, column: str = "description"
) -> DataFrame:
    """Add `place_source`, `place_name` and `place_type`, using the unmodified text column as the lookup key."""
    places = answers.of(
        PLACES, "place_results.title AS place_name", "place_results.type AS place_type"
    )
    joined = join_null_safe(
        rows,
        places.withColumnsRenamed({"cache_key": column, "source": "place_source"}),
        [column],
    )
    return joined.withColumn("place_source", F.expr("coalesce(place_source, 'none')"))


def find_cache_misses(
    ledger: DataFrame, cache: DataFrame, provider: str = SEARCH
) -> DataFrame:
    """Return the ledger's distinct uncached queries for a provider, with usage counts and latest transaction date."""
    if provider not in QUERY_BUILDERS:
        raise ConfigError(
            f"unknown provider {provider!r}; known are {sorted(QUERY_BUILDERS)}"
        )
    cached = cache.where(F.col("provider") == provider).selectExpr("cache_key AS query")
    return (
        ledger.groupBy("description")
        .agg(F.expr("count(*) AS transactions"), F.expr("max(date) AS date"))
        .groupBy(QUERY_BUILDERS[provider]("description").alias("query"))
        .agg(
            F.expr("sum(transactions) AS transaction_count"),
            F.expr("count(*) AS description_count"),
            F.expr("max(date) AS last_date"),
        )
        .join(cached, "query", "left_anti")
    )


def cache_rows_from_first_responses(
    queries: DataFrame, responses: DataFrame, provider: str
) -> DataFrame:
    """Build cache rows from the first response to each `query`, if any, stamped with the processing time."""
    first_responses = first_per_key(
        responses.where(F.col("provider") == provider), ["cache_key"], FETCH_ORDER
    )
    return first_responses.join(
        queries.selectExpr("query AS cache_key"), "cache_key", "left_semi"
    ).selectExpr(
        "*",
        "current_timestamp() AS update_date",
        "1L AS fetch_count",
        "fetched_at AS last_fetched_at",
        "fetch_id AS last_fetch_id",
    )


def get_place_cache_status(
    ledger: DataFrame, cache: DataFrame, previous_cache: DataFrame
) -> DataFrame:
    """Mark each merchant description or cached place as 'cached' (in `previous_cache`), 'added' or 'unanswered'."""
    transaction_counts = ledger.groupBy(F.col("description").alias("cache_key")).count()
    flagged_cache = cache.join(
        previous_cache.selectExpr(*CACHE_KEY, "true AS was_cached"),
        list(CACHE_KEY),
        "left",
    )
    return transaction_counts.join(
        flagged_cache.where(F.col("provider") == PLACES), "cache_key", "full"
    ).selectExpr(
        "cache_key",
        "IF(provider IS NULL, 'unanswered', IF(was_cached, 'cached', 'added')) AS status",
        "IF(was_cached, NULL, last_fetch_id) AS fetch_id",
        "place_results.title AS place_title",
        "place_results.type AS place_type",
        "coalesce(count, 0) AS transaction_count",
    )


def merge_responses(cache: DataFrame, responses: DataFrame) -> DataFrame:
    """Build updated cache rows for the keys in `responses`, which must hold each key's full, deduplicated history.

    Each result field takes its latest non-null value from the responses, falling back to the cached value.
    """
    order_columns = ", ".join(FETCH_ORDER)
    latest = responses.groupBy(*CACHE_KEY).agg(
        *[
            F.expr(
                f"max_by({field}, struct({order_columns})) FILTER (WHERE {field} IS NOT NULL) AS new_{field}"
            )
            for field in PROVIDER_RESULT.names
        ],
        F.expr("count(*) AS fetch_count"),
        F.expr("max(fetched_at) AS last_fetched_at"),
        F.expr(f"max(struct({order_columns})).fetch_id AS last_fetch_id"),
    )
    return latest.join(
        cache.select(*CACHE_KEY, *PROVIDER_RESULT.names), list(CACHE_KEY), "left"
    ).selectExpr(
        *CACHE_KEY,
        "current_timestamp() AS update_date",
        *[
            f"coalesce(new_{field}, {field}) AS {field}"
            for field in PROVIDER_RESULT.names
        ],
        "fetch_count",
        "last_fetched_at",
        "last_fetch_id",
    )


def ask_provider(
    queries: DataFrame,
    provider: str,
    client: Callable[[str], Mapping[str, Any] | None],
    parallel_calls: int = 8,
) -> DataFrame:
    """Call `client` on the executors for each `query` and return the results as provider responses.

    `client` returns the provider's JSON response as a mapping, or None if there is no result. The output is
    materialized eagerly, so reading it again does not repeat the calls.
    """

    def fetch_batches(batches: Iterator[Any]) -> Iterator[Any]:
        for batch in batches:
            yield batch.assign(
                answer=[json.dumps(client(query)) for query in batch["query"]]
            )

    fetched_at = F.lit(datetime.now().astimezone())
    raw_responses = materialize(
        queries.select("query")
        .repartition(parallel_calls, "query")
        .mapInPandas(fetch_batches, "query string, answer string")
    )
    responses = raw_responses.where("answer != 'null'").select(
        F.xxhash64(F.lit(provider), "query", fetched_at),
        fetched_at,
        F.lit(provider),
        "query",
        F.inline(F.array(F.from_json("answer", PROVIDER_RESULT))),
    )
    return responses.toDF(*PROVIDER_RESPONSES.names)


def normalize_business_types(cache: DataFrame, rules: RuleBook) -> DataFrame:
    """Strip the town suffix from each cached business type and map it to a canonical type where a rule matches."""
    rule = first_matching_rule(rules.of("type_normalization"), "raw_type")
    return (
        cache.groupBy(
            F.expr("coalesce(knowledge_graph.type, place_results.type) AS raw_type")
        )
        .agg(F.expr("count(*) AS entry_count"))
        .where("raw_type IS NOT NULL")
        .withColumn("base_type", strip_town_suffix("raw_type"))
        .withColumn("normalized_type", F.coalesce(rule["replacement"], "base_type"))
        .select("raw_type", "base_type", "normalized_type", "entry_count")
    )
