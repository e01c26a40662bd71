"""Similarity-based category suggestions, from precomputed embeddings or from merchant name tokens."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from hearthbook.functions.text import extract_letter_runs
from hearthbook.operators.enrichment import with_business_info
from hearthbook.operators.keyed import (
    first_per_key,
    derive_per_distinct_value,
    join_salted,
)
from hearthbook.operators.lookups import MISSING, Lookups
from hearthbook.operators.merchants import with_normalized_name
from hearthbook.operators.rows import with_costly_column
from hearthbook.workspace import materialize

EMBEDDING_SIZE = 64
# Approximate number of items and centroids compared per task, and the number of items per matrix multiplication.
BLOCK_ITEMS = 100_000
BLOCK_LABELS = 10_000
SLICE_ITEMS = 256

# Words are also matched by character n-grams: the n-gram length, and its weight relative to a whole word.
FRAGMENT_LETTERS, FRAGMENT_WEIGHT = 4, 0.1


def find_nearest_category(items: DataFrame, size: int = EMBEDDING_SIZE) -> DataFrame:
    """For each `vec_id`, return the `label` whose centroid has the highest cosine similarity (lowest label on ties).

    Vectors with the wrong dimension, null or non-finite elements, or zero norm are ignored and get no label. Items and
    centroids are split into blocks; each pair of blocks is compared by matrix multiplication, and the best match is
    kept for each item.
    """
    is_valid_expr = f"""
        array_size(embedding) = {size} AND array_size(array_compact(embedding)) = {size}
        AND greatest(array_max(embedding), -array_min(embedding)) NOT IN (0, double('inf'), double('nan'))
    """
    vectors = with_costly_column(
        items, "vector", F.expr(f"IF({is_valid_expr}, embedding, NULL)")
    )
    centroids = materialize(_normalize_centroids(vectors))

    def find_nearest_in_block(block: pa.Table, candidates: pa.Table) -> pa.Table:
        def to_matrix(rows: pa.Table) -> np.ndarray:
            return (
                rows["vector"]
                .combine_chunks()
                .flatten()
                .to_numpy()
                .astype(np.float64)
                .reshape(-1, size)
            )

        has_match = block["vector"].is_valid().to_numpy() & (len(candidates) > 0)
        nearest = np.zeros(len(block), np.int32)
        similarity = np.zeros(len(block))
        candidates = candidates.sort_by("label")
        indices = np.flatnonzero(has_match)
        item_matrix = to_matrix(block)
        labels = candidates["label"].to_numpy()
        centroid_matrix = to_matrix(candidates)
        for start in range(0, len(indices), SLICE_ITEMS):
            batch = slice(start, start + SLICE_ITEMS)
            projections = item_matrix[batch] @ centroid_matrix.T
            nearest[indices[batch]] = labels[projections.argmax(axis=1)]
            similarity[indices[batch]] = projections.max(axis=1) / np.linalg.norm(
                item_matrix[batch], axis=1
            )
        result_columns = [
            pa.array(column, mask=~has_match) for column in (nearest, similarity)
        ]
        return pa.table(
            [block["vec_id"], *result_columns],
            ["vec_id", "nearest_label", "similarity"],
        )

    num_blocks = {
        "vec_id": math.ceil(items.count() / BLOCK_ITEMS),
        "label": math.ceil(centroids.count() / BLOCK_LABELS),
    }

    def group_by_block_pair(rows: DataFrame, key: str, other_key: str) -> GroupedData:
        key_block = (
            F.pmod(F.xxhash64(key), F.lit(max(num_blocks[key], 1)))
            .cast("int")
            .alias(f"{key}_block")
        )
        other_blocks = F.explode(
            F.sequence(F.lit(0), F.lit(max(num_blocks[other_key], 1) - 1))
        ).alias(f"{other_key}_block")
        return rows.select(key, "vector", key_block, other_blocks).groupBy(
            "vec_id_block", "label_block"
        )

    cogrouped = group_by_block_pair(vectors, "vec_id", "label").cogroup(
        group_by_block_pair(centroids, "label", "vec_id")
    )
    matches = cogrouped.applyInArrow(
        find_nearest_in_block, "vec_id bigint, nearest_label int, similarity double"
    )
    return first_per_key(
        matches,
        ["vec_id"],
        [F.isnull("similarity"), -F.col("similarity"), "nearest_label"],
    )


def _normalize_centroids(vectors: DataFrame) -> DataFrame:
    """Return each label's L2-normalized centroid as `vector`, keeping the lowest `label` among duplicates."""
    return (
        vectors.filter("label IS NOT NULL")
        .select("label", F.posexplode("vector").alias("position", "value"))
        .groupBy("label", "position")
        .agg(F.avg("value").alias("value"))
        .groupBy("label")
        .agg(F.expr("sort_array(collect_list(struct(position, value))).value AS mean"))
        .selectExpr(
            "*",
            "sqrt(aggregate(mean, 0D, (total, value) -> total + value * value)) AS length",
        )
        .filter("length > 0")
        .groupBy(F.expr("transform(mean, value -> value / length) AS vector"))
        .agg(F.min("label").alias("label"))
    )


def match_categories_by_similarity(
    ledger: DataFrame, categories: DataFrame, lookups: Lookups
) -> DataFrame:
    """Suggest the most similar category for each normalized merchant name, based on its name and business type.

    Each term (a word or character n-gram) is embedded with one dimension per category, holding that category's share
    of the *other* labelled merchants with the term. This leave-one-out encoding excludes a merchant's own label.
    Each category name counts as one labelled merchant, so categories without labels can still be matched. A merchant's
    vector is the weighted sum of its term vectors, and `similarity` is its cosine similarity to the suggested
    category's axis. Merchants with no known term get no suggestion.
    """
    counts = ledger.groupBy("description", "category").count()
    counts = counts.join(
        categories.selectExpr("id AS category", "id AS label"), "category", "left"
    )
    merchants = materialize(_build_merchant_profiles(counts, lookups))
    category_terms = categories.select(
        F.col("id").alias("label"), F.explode(_tokenize("category")).alias("term")
    )
    category_names = categories.selectExpr(
        "id AS category_id", "category AS category_name"
    )
    nearest = _find_nearest_labels(
        merchants.select("normalized", "type"), merchants, category_terms
    ).drop("type")
    return merchants.join(
        nearest.join(category_names, "category_id"), "normalized", "left"
    ).selectExpr(
        "normalized",
        "type",
        "transaction_count",
        "label AS hand_label",
        "category_id",
        "category_name",
        "similarity",
    )


def with_semantic_class(
    rows: DataFrame, lookups: Lookups, name: str, business_type: str
) -> DataFrame:
    """Add `semantic_class`, the label in `lookups.labelled` most similar to the normalized name and business type.

    Uses the same method as `match_categories_by_similarity`. A merchant's own labels are excluded to prevent target
    leakage during training.
    """
    labelled = lookups.labelled.filter("category IS NOT NULL").groupBy(
        "description", F.col("category").alias("label")
    )
    reference_merchants = materialize(
        _build_merchant_profiles(labelled.count(), lookups)
    )

    def classify(merchants: DataFrame) -> DataFrame:
        nearest = _find_nearest_labels(
            merchants.select("_merchant.*"), reference_merchants
        )
        return nearest.selectExpr(
            "struct(normalized, type) AS _merchant", "category_id AS semantic_class"
        )

    merchant = F.struct(
        F.col(name).alias("normalized"),
        F.nullif(business_type, F.lit(MISSING)).alias("type"),
    )
    return derive_per_distinct_value(
        rows.withColumn("_merchant", merchant), "_merchant", classify
    ).drop("_merchant")


def _find_nearest_labels(
    merchants: DataFrame,
    reference_merchants: DataFrame,
    extra_terms: DataFrame | None = None,
) -> DataFrame:
    """Return `category_id` and `similarity` for the `merchants` that share a term with another labelled merchant."""
    term = F.explode(_tokenize("normalized", "type")).alias("term")
    labelled_terms = reference_merchants.filter("label IS NOT NULL").select(
        "normalized", "label", term
    )
    # Force a sort-merge join: Spark sizes the exploded terms by their materialized input and would broadcast them all.
    merchant_terms = materialize(
        merchants.select("*", term).join(
            labelled_terms.hint("merge"), ["normalized", "term"], "left"
        )
    )
    term_vectors = (
        (
            labelled_terms.unionByName(extra_terms, allowMissingColumns=True)
            if extra_terms
            else labelled_terms
        )
        .groupBy("term", "label")
        .count()
        .groupBy("term")
        .agg(
            F.expr("collect_list(struct(label AS category_id, count)) AS axes"),
            F.expr("sum(count) AS uses"),
        )
    )
    # Smooth by adding one to the denominator, so a term seen only once weighs less than a frequent one.
    share = "(count - int(label <=> category_id)) / (uses - int(label IS NOT NULL) + 1)"
    weight = f"IF(startswith(term, ' '), 1, {FRAGMENT_WEIGHT})"
    return (
        join_salted(merchant_terms, term_vectors.hint("merge"), "term")
        # Repartition by merchant before exploding the vectors, so the aggregations below need no further shuffle.
        .repartition("normalized", "type")
        .select("*", F.inline_outer("axes"))
        .filter(f"{share} > 0")
        .groupBy("normalized", "type", "category_id")
        .agg(
            F.expr(
                f"double(sum(CAST({weight} * {share} AS decimal(18, 17)))) AS extent"
            )
        )
        .groupBy("normalized", "type")
        .agg(
            F.expr("min(struct(-extent, category_id)).category_id AS category_id"),
            F.expr(
                "least(1D, try_divide(max(extent), sqrt(sum(extent * extent)))) AS similarity"
            ),
        )
    )


def _build_merchant_profiles(counts: DataFrame, lookups: Lookups) -> DataFrame:
    """Aggregate counts by `description` and `label` into each normalized name's total and most common type and label."""
    enriched = with_business_info(
        with_normalized_name(counts, lookups.rules), lookups.answers, lookups.rules
    )
    return (
        enriched.groupingSets(
            [["normalized", "type"], ["normalized", "label"]],
            "normalized",
            "type",
            "label",
        )
        .agg(F.expr("sum(count) AS count"), F.expr("grouping(label) = 1 AS by_type"))
        .groupBy("normalized")
        .agg(
            F.expr("sum(count) FILTER (WHERE by_type) AS transaction_count"),
            F.expr(
                "min_by(type, struct(-count, type)) FILTER (WHERE type IS NOT NULL) AS type"
            ),
            F.expr(
                "min_by(label, struct(-count, label)) FILTER (WHERE label IS NOT NULL) AS label"
            ),
        )
    )


def _tokenize(*text_columns: str) -> Column:
    """Return the distinct words, prefixed with a space, and character n-grams, which also match truncated words."""
    text = F.lower(F.concat_ws(" ", *text_columns))
    ngrams = F.regexp_extract_all(
        text, F.lit(rf"(?=(\p{{L}}{{{FRAGMENT_LETTERS}}}))"), 1
    )
    return F.array_union(
        F.transform(extract_letter_runs(text), lambda word: F.concat(F.lit(" "), word)),
        ngrams,
    )
