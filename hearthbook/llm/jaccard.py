"""Exact Jaccard similarity self-join on word shingles, using T-occurrence search over inverted lists.

A document with n shingles can only match a document that shares at least T = ceil(similarity * n) of them.

1. A `Census` pass counts each shingle's document frequency. Shingles unique to one document are pruned, as are
   documents left with fewer than T shingles, which removes almost all documents without a near duplicate.
2. Documents with the same shingle count and the same shared shingles (exact duplicates, or instances of one template)
   form an equivalence class, keyed by the `twins` column. Only one representative per class is searched.
3. Representatives are partitioned into size-bounded `cells` that co-locate similar documents, then searched with
   DivideSkip.

Counting all links in a large cluster of distinct near duplicates takes quadratic work, distributed across many tasks.
When only connected components are needed, cells already known to be connected are not compared. Shingles are compared
by their 64-bit hashes.
"""

from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from hearthbook.errors import ConfigError
from hearthbook.llm import arrays
from hearthbook.llm.cells import all_links, connecting_links, ceil_percent
from hearthbook.llm.census import UPPER_COUNT_DTYPES, LookupFn, Census
from hearthbook.llm.columns import temp_column_name
from hearthbook.llm.components import with_component_roots
from hearthbook.llm.joins import (
    select_keyed_texts,
    salted_join,
    checkpoint_and_free_shuffles,
    join_results,
)
from hearthbook.llm.words import NON_WHITESPACE, Words, count_occurrences
from hearthbook.workspace import materialize_outcome

# `shared` holds shingles that also occur in other documents, rarest first. A match must share one of the first `n_rarest`.
SHINGLE_SETS_SCHEMA = "doc_id long, text_hash long, n_shingles long, twins binary, shared array<long>, n_rarest int, anchor long"

LinkSearch = Callable[[DataFrame, int], DataFrame]


def jaccard_join(
    docs: DataFrame, shingle_words: int = 5, percent: int = 80, count_links: bool = True
) -> DataFrame:
    """Link documents whose word shingle sets have a Jaccard similarity of at least `percent` / 100.

    Text is split on ASCII whitespace, with A-Z lowercased. A text shorter than `shingle_words` forms a single shingle.
    Adds `n_shingles`, `n_links` and `component_id`, the smallest `doc_id` in the row's connected component. If
    `count_links` is false, `n_links` is omitted and large clusters of near duplicates take linear work.

    Null or blank texts have no shingles or links. Duplicate rows link to each other. Rows that share an id are compared
    separately, but their components may be merged because components are identified by id. Rows with a null id are
    skipped and get null results. Empty input yields empty output. Other columns pass through unless an output column
    has the same name.
    """
    if count_links:
        return join_results(
            docs, _materialize_linked_documents(docs, shingle_words, percent, all_links)
        )
    return join_results(
        docs,
        _materialize_linked_documents(
            docs, shingle_words, percent, connecting_links
        ).drop("n_links"),
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, percent: int = 80
) -> DataFrame:
    """Keep the row with the smallest id in each `jaccard_join` component, with all columns unchanged.

    Duplicate rows are reduced to one. Rows with a null id or no words never match, so they are all kept.
    """
    is_root_col = temp_column_name()
    row_number_col = temp_column_name()
    linked_df = _materialize_linked_documents(
        docs, shingle_words, percent, connecting_links
    ).filter("n_links > 0")
    flagged_df = join_results(
        docs,
        linked_df.select(
            "doc_id", "text_hash", F.expr("doc_id = component_id").alias(is_root_col)
        ),
    )
    dedup_window = Window.partitionBy("doc_id").orderBy("text")
    roots_df = (
        flagged_df.filter(F.col(is_root_col))
        .withColumn(row_number_col, F.row_number().over(dedup_window))
        .filter(F.col(row_number_col) == 1)
    )
    return (
        flagged_df.filter(F.col(is_root_col).isNull())
        .drop(is_root_col)
        .union(roots_df.drop(is_root_col, row_number_col))
    )


def _materialize_linked_documents(
    docs: DataFrame, shingle_words: int, percent: int, search: LinkSearch
) -> DataFrame:
    if shingle_words < 1 or not 0 < percent <= 100:
        raise ConfigError(
            "a shingle has at least one word, and the similarity is 1 to 100 percent"
        )
    texts = select_keyed_texts(docs).filter("doc_id IS NOT NULL")
    return materialize_outcome(
        docs.sparkSession,
        partial(_link_documents, texts, shingle_words, percent, search),
    )


def _link_documents(
    texts: DataFrame, shingle_words: int, percent: int, search: LinkSearch
) -> DataFrame:
    extract_keys = partial(_shingle_census_keys, shingle_words)
    build_sets = partial(_build_shared_shingle_sets, shingle_words, percent)
    shingle_sets_df = checkpoint_and_free_shuffles(
        Census.sized_for(texts, UPPER_COUNT_DTYPES).run(
            texts, extract_keys, build_sets, SHINGLE_SETS_SCHEMA
        )
    )
    candidates_df = shingle_sets_df.filter("twins IS NOT NULL")
    classes_df = checkpoint_and_free_shuffles(_deduplicate_shingle_sets(candidates_df))
    linked_df = salted_join(
        candidates_df,
        _resolve_links_and_components(classes_df, search(classes_df, percent), percent),
        "twins",
        ["doc_id"],
    )
    return linked_df.unionByName(
        shingle_sets_df.filter("twins IS NULL"), allowMissingColumns=True
    ).select(
        "doc_id",
        "text_hash",
        "n_shingles",
        F.coalesce("component_id", "doc_id").alias("component_id"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
    )


def _hash_distinct_shingles(
    size: int, texts: pa.ChunkedArray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct shingle hashes of each text and the row index of each hash."""
    words = Words.of(pc.ascii_lower(texts), NON_WHITESPACE)
    hashes = words.windows(size)
    is_shingle_start = words.remaining >= size
    for n_words in range(1, size):
        if len(starts := words.bounds[:-1][words.counts == n_words]):
            hashes[starts], is_shingle_start[starts] = (
                words.windows(n_words)[starts],
                True,
            )
    hashes = hashes[is_shingle_start]
    row_indices = words.owners[is_shingle_start]
    _, is_first = count_occurrences(hashes, row_indices)
    return hashes[is_first], row_indices[is_first]


def _shingle_census_keys(size: int, block: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    hashes, row_indices = _hash_distinct_shingles(size, block["text"])
    return hashes, block["doc_id"].to_numpy()[row_indices]


def _build_shared_shingle_sets(
    size: int, percent: int, block: pa.Table, answer: LookupFn
) -> dict:
    hashes, row_indices = _hash_distinct_shingles(size, block["text"])
    doc_freqs = answer(hashes)["count"]
    bounds = np.searchsorted(row_indices, np.arange(len(block) + 1))
    n_shingles = np.diff(bounds)
    n_shared = arrays.sums(doc_freqs > 1, bounds)
    n_rarest = n_shared - ceil_percent(percent, n_shingles) + 1
    class_keys, shared, anchors = ([None] * len(block) for _ in range(3))
    for row in np.flatnonzero((n_rarest > 0) & (n_shared > 0)):
        row_slice = slice(bounds[row], bounds[row + 1])
        ranked_hashes = hashes[row_slice][
            np.lexsort((hashes[row_slice], doc_freqs[row_slice]))
        ][-n_shared[row] :].view(np.int64)
        # Near duplicates usually have the same minimum hash over their frequent shingles, so it co-locates them in a cell.
        class_keys[row], shared[row] = (
            xxh3_128_digest(ranked_hashes, int(n_shingles[row])),
            ranked_hashes,
        )
        anchors[row] = ranked_hashes[n_rarest[row] - 1 :].min()
    return {
        "doc_id": block["doc_id"],
        "text_hash": block["text_hash"],
        "n_shingles": n_shingles,
        "twins": pa.array(class_keys, pa.binary()),
        "shared": pa.array(shared, pa.list_(pa.int64())),
        "n_rarest": n_rarest,
        "anchor": pa.array(anchors, pa.int64()),
    }


def _deduplicate_shingle_sets(shingle_sets_df: DataFrame) -> DataFrame:
    first_values = [
        F.first(name).alias(name)
        for name in ("n_shingles", "shared", "n_rarest", "anchor")
    ]
    classes_df = shingle_sets_df.groupBy("twins").agg(
        F.min("doc_id").alias("node"), F.count("*").alias("copies"), *first_values
    )
    return classes_df.withColumn("n_shared", F.size("shared").cast("long"))


def _resolve_links_and_components(
    classes_df: DataFrame, links_df: DataFrame, percent: int
) -> DataFrame:
    """Return the link count and component of each linked class. Members of a class overlap only in `shared` shingles."""
    self_linked_df = classes_df.filter(
        f"copies > 1 AND 100 * n_shared >= {percent} * (2 * n_shingles - n_shared)"
    )
    link_counts_df = links_df.drop("other").unionByName(
        self_linked_df.selectExpr("twins", "node", "copies - 1 AS n_links")
    )
    totals_df = link_counts_df.groupBy("twins", "node").agg(
        F.sum("n_links").alias("n_links")
    )
    return with_component_roots(totals_df, links_df).selectExpr(
        "twins", "n_links", "root AS component_id"
    )
