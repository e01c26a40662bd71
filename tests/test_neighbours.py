import tracemalloc
from collections import Counter, defaultdict

import numpy as np
import pytest

from hearthbook.learning.embedding import TextEmbedding
from hearthbook.operators import neighbours
from hearthbook.operators.neighbours import find_nearest_neighbours
from hearthbook.queries.datasets_sql import TRAINING_SET_CLEAN
from hearthbook.queries.merchants import merchant_neighbours
from hearthbook.queries.merchants_sql import TRANSACTION_FEATURES
from tests.support import frame, query_duckdb, values

VECTORS_SCHEMA = "id long, vector array<double>"


def cosine_similarity_matrix(vectors) -> np.ndarray:
    """Return pairwise cosine similarities, with the diagonal set below -1 so that self-matches rank last."""
    unit_vectors = np.array(vectors) / np.linalg.norm(vectors, axis=1, keepdims=True)
    return unit_vectors @ unit_vectors.T - 3 * np.eye(len(unit_vectors))


@pytest.mark.parametrize(
    ("spread", "most_probed"), [(0.4, 0.2), (100, 1)], ids=["clustered", "shapeless"]
)
def test_probe_count_adapts_to_data_and_meets_target_recall(
    spark, monkeypatch, spread, most_probed
):
    monkeypatch.setattr(neighbours, "BLOCK_ROWS", 60)
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(30, 16))[rng.integers(30, size=3000)] + rng.normal(
        0, spread, (3000, 16)
    )
    df = frame(spark, VECTORS_SCHEMA, list(enumerate(vectors.tolist())))
    search = find_nearest_neighbours(df, df.filter("id < 2500"))
    exact_cosines = cosine_similarity_matrix(vectors)[:, :2500]
    query_ids, ranks, neighbour_ids, cosines = map(
        np.array, zip(*values(search.pairs, "id", "place", "neighbour", "cosine"))
    )
    assert ranks.tolist() == [1, 2, 3, 4, 5] * 3000 and len(
        {*zip(query_ids, neighbour_ids)}
    ) == len(query_ids)
    assert cosines == pytest.approx(exact_cosines[query_ids, neighbour_ids], abs=1e-5)
    recall = np.mean(cosines >= np.sort(exact_cosines)[query_ids, -5] - 1e-5)
    assert recall > 0.95 and recall == pytest.approx(search.recall, abs=0.02)
    assert search.probes <= most_probed * search.lists


def test_top_k_limits_peak_memory_to_one_slice_of_cosines(monkeypatch):
    monkeypatch.setattr(neighbours, "SLICE_COSINES", 2**15)
    vectors = np.random.default_rng(1).normal(size=(2000, 8))
    tracemalloc.start()
    try:
        nearest = neighbours._top_k_indices(vectors, vectors, 6)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < 2 * 2**20
    assert (np.sort(nearest) == np.sort(np.argsort(vectors @ vectors.T)[:, -6:])).all()


def test_index_caps_duplicate_vectors(spark):
    df = spark.range(20_000).selectExpr(
        "id", "array(1D, IF(id < 3, id + 1, 0)) AS vector"
    )
    pairs_df = find_nearest_neighbours(df, df).pairs
    assert values(
        pairs_df, "count(*)", "count_if(id = neighbour)", "max(neighbour)"
    ) == [(100_000, 0, 8)]
    assert values(pairs_df.filter("id >= 3"), "min(cosine)") == [1]


@pytest.mark.parametrize("indexed", [0, 1, 3])
def test_index_smaller_than_k_returns_all_other_vectors(spark, indexed):
    df = frame(
        spark, VECTORS_SCHEMA, [(0, [1, 0]), (1, [-1, 0]), (2, [0, 0]), (3, [1, 1])]
    )
    pairs_df = find_nearest_neighbours(df, df.filter(f"id < {indexed}")).pairs
    assert values(pairs_df, "id", "neighbour") == [
        (a, b) for a in range(4) for b in range(indexed) if a != b
    ]


def test_words_with_shared_context_have_similar_embeddings(spark):
    words_by_type = {
        "bakery": ["bread", "rolls", "cakes"],
        "garage": ["tyres", "motor", "fuel"],
        "school": ["math", "kids"],
    }
    texts = [
        (word, business_type)
        for business_type, words in words_by_type.items()
        for word in words
    ] * 5
    model = TextEmbedding.fit(
        frame(spark, "name string, type string", texts),
        ["name", "type"],
        size=3,
        passes=4,
    )
    queries_df = frame(
        spark, "name string", [("BREAD 12",), ("cakes",), ("tyres",), ("",), (None,)]
    )
    vectors = {
        name: np.array(vector)
        for name, vector in model.embed(queries_df, ["name"]).collect()
    }
    assert (
        vectors["BREAD 12"] @ vectors["cakes"]
        > 0.9
        > 0.3
        > vectors["BREAD 12"] @ vectors["tyres"]
    )
    assert vectors[""] @ vectors[None] == pytest.approx(1)


def test_merchant_neighbours_match_exact_search_and_beat_majority_label_baseline(
    spark, data_dir
):
    folder = str(data_dir / "sf0.01")
    merchants = merchant_neighbours(spark, folder).collect()
    label_counts = defaultdict(Counter)
    for name, business_type, label in query_duckdb(
        folder, f"SELECT normalized, type, category FROM ({TRAINING_SET_CLEAN})"
    )[1]:
        label_counts[name, business_type][label] += 1
    merchant_keys = query_duckdb(
        folder, f"SELECT DISTINCT normalized, type FROM ({TRANSACTION_FEATURES})"
    )[1]
    labels = {
        key: max(sorted(label_counts[key]), key=label_counts[key].get, default=None)
        for key in merchant_keys
    }
    assert (
        len(merchants) == len(labels)
        and {row[:2]: row.label for row in merchants} == labels
    )

    exact_cosines = cosine_similarity_matrix([row.vector for row in merchants])
    index_by_key = {row[:2]: i for i, row in enumerate(merchants)}
    top_k_thresholds = np.sort(
        exact_cosines[:, [row.label is not None for row in merchants]]
    )[:, -5]
    pairs = [
        (i, neighbour)
        for i, row in enumerate(merchants)
        for neighbour in row.neighbours
    ]
    assert len(pairs) == 5 * len(merchants)
    assert all(
        abs(neighbour.cosine - exact_cosines[i, index_by_key[neighbour[:2]]]) < 1e-5
        for i, neighbour in pairs
    )
    assert all(
        neighbour.label is not None and neighbour.label == labels[neighbour[:2]]
        for _, neighbour in pairs
    )
    assert (
        np.mean(
            [neighbour.cosine >= top_k_thresholds[i] - 1e-5 for i, neighbour in pairs]
        )
        > 0.95
    )

    labelled = [row for row in merchants if row.label is not None]
    for rows in (labelled, [row for row in labelled if row.type == "MISSING"]):
        majority_count = max(Counter(row.label for row in rows).values())
        assert (
            sum(row.label == row.neighbours[0].label for row in rows)
            > 3 * majority_count
        )
