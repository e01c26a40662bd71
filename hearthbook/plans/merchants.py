"""Jobs that use labelled history to derive merchant name matching rules and find similar merchants."""

import logging
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthbook.learning.embedding import TextEmbedding
from hearthbook.operators import rule_index
from hearthbook.operators.enrichment import with_business_info
from hearthbook.operators.examples import LABEL
from hearthbook.operators.keyed import first_per_key, join_salted
from hearthbook.operators.lookups import MERCHANT_KEY, MISSING
from hearthbook.operators.merchants import summarize_merchant_names
from hearthbook.operators.neighbours import find_nearest_neighbours
from hearthbook.sources.warehouse import Warehouse
from hearthbook.workspace import job_scratch, materialize, run_concurrently

logger = logging.getLogger(__name__)


@job_scratch()
def match_history_rules(examples: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Derive `history_rules` from labelled examples, and find each ledger name's first matching rule in each direction.

    Term-in-name matching catches new branches of known merchants, and name-in-term matching catches truncated names.
    The matches are written to `history_rule_matches` and returned.
    """
    rules = warehouse.table("history_rules")
    matches = warehouse.table("history_rule_matches")
    name_variants = summarize_merchant_names(
        warehouse.ledger.read(), warehouse.sources.rules
    )
    names, _ = run_concurrently(
        warehouse.spark,
        lambda: materialize(
            name_variants.groupBy("normalized").agg(
                F.expr("sum(transaction_count) transaction_count")
            )
        ),
        lambda: rules.replace(
            rule_index.derive_rules_from_history(examples, "normalized", LABEL)
        ),
    )

    def match_rules(direction: str) -> DataFrame:
        queries = names.select(
            "normalized", F.lit(direction).alias("direction"), "transaction_count"
        )
        order = rule_index.order_by_support()
        return rule_index.with_first_matching_rule(
            queries, "normalized", rules.read(), order, direction
        )

    results = run_concurrently(
        warehouse.spark,
        *[partial(match_rules, direction) for direction in rule_index.DIRECTIONS]
    )
    matches.replace(reduce(DataFrame.union, results))
    return matches.read()


@job_scratch()
def audit_history_rules(
    examples: DataFrame, warehouse: Warehouse, direction: str = rule_index.TERM_IN_NAME
) -> DataFrame:
    """Find rules derived from labelled examples that never apply because a rule with higher support shadows them.

    A contradicted rule indicates a merchant that a shorter name would assign to a different category. All rules are
    written to `history_rule_audit` with their status, and that table is returned.
    """
    rules = materialize(
        rule_index.derive_rules_from_history(examples, "normalized", LABEL)
    )
    audited = rule_index.audit_rules(
        rules, "rule_class", rule_index.order_by_support(), direction
    )
    shadowing_columns = (
        "hidden_by.term AS hiding_term",
        "hidden_by.rule_class AS hiding_class",
    )
    table = warehouse.table("history_rule_audit")
    table.replace(audited.selectExpr(*rules.columns, "status", *shadowing_columns))
    return table.read()


@job_scratch()
def find_similar_merchants(
    examples: DataFrame, warehouse: Warehouse, count: int = 5
) -> DataFrame:
    """Embed every merchant in the ledger and find its `count` nearest labelled neighbours.

    A merchant is keyed by normalized name and business type, and its `label` is the most common among its examples
    (lowest on ties). Embeddings are fitted on those two columns only. The result is written to `merchant_neighbours`.
    """
    merchants = materialize(
        _get_distinct_merchants(examples, warehouse).withColumn(
            "id", F.monotonically_increasing_id()
        )
    )
    merchants = materialize(
        TextEmbedding.fit(merchants, MERCHANT_KEY).embed(merchants, MERCHANT_KEY)
    )
    labelled = merchants.filter("label IS NOT NULL")
    search = find_nearest_neighbours(merchants, labelled, count)
    logger.info(
        "probing %d of %d lists, for a recall of %.3f",
        search.probes,
        search.lists,
        search.recall,
    )

    enriched_pairs = join_salted(
        materialize(search.pairs),
        labelled.withColumnRenamed("id", "neighbour"),
        "neighbour",
    )
    entry = F.struct(
        "place", F.struct(*MERCHANT_KEY, "label", "cosine").alias("merchant")
    )
    neighbour_lists = enriched_pairs.groupBy("id").agg(
        F.sort_array(F.collect_list(entry))["merchant"].alias("neighbours")
    )
    neighbours = F.coalesce("neighbours", F.array()).alias("neighbours")
    table = warehouse.table("merchant_neighbours")
    table.replace(
        merchants.join(neighbour_lists, "id", "left").select(
            *MERCHANT_KEY, "label", "vector", neighbours
        )
    )
    return table.read()


def _get_distinct_merchants(examples: DataFrame, warehouse: Warehouse) -> DataFrame:
    lookups = warehouse.lookups()
    name_variants = with_business_info(
        summarize_merchant_names(lookups.ledger, lookups.rules),
        lookups.answers,
        lookups.rules,
    )
    label_counts = examples.groupBy(*MERCHANT_KEY, F.col(LABEL).alias("label")).count()
    labels = first_per_key(
        label_counts, MERCHANT_KEY, [F.negative("count"), "label"]
    ).drop("count")
    return (
        name_variants.select(*MERCHANT_KEY)
        .fillna(MISSING)
        .distinct()
        .join(labels, list(MERCHANT_KEY), "left")
    )
