import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from hearthbook.llm import cells, jaccard
from hearthbook.llm.arrays import lengths_to_bounds
from hearthbook.llm.components import find_connected_components
from hearthbook.llm.divide_skip import InvertedLists
from tests.llm import brute_force
from tests.llm.support import (
    assert_columns_preserved,
    documents,
    generate_prose,
    with_conflicting_columns,
)
from tests.support import frame, values

RESULT_COLUMNS = ("doc_id", "n_shingles", "component_id", "n_links")
TOKEN_SET_STRATEGY = st.sets(st.integers(0, 11), min_size=1)


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(TOKEN_SET_STRATEGY, min_size=1, max_size=25),
    TOKEN_SET_STRATEGY,
    st.integers(1, 12),
    st.integers(0, 25),
)
def test_divide_skip_returns_exactly_the_sets_meeting_min_overlap(
    token_sets, query, min_overlap, id_limit
):
    index = InvertedLists(
        np.array([token for tokens in token_sets for token in tokens]),
        lengths_to_bounds([len(tokens) for tokens in token_sets]),
    )
    expected = [
        (set_id, len(tokens & query))
        for set_id, tokens in enumerate(token_sets[:id_limit])
        if len(tokens & query) >= min_overlap
    ]
    assert (
        list(zip(*index.search(np.array(list(query)), min_overlap, id_limit)))
        == expected
    )


def test_connected_components_of_chain_and_star_graphs(spark):
    chain = random.Random(1).sample(range(-20, 20), 40)
    edges = [
        *zip(chain, chain[1:]),
        *[(500, leaf) for leaf in range(100, 400)],
        (7, 7),
        (900, 900),
    ]
    roots = brute_force.connected_components(
        [node for edge in edges for node in edge], edges
    )
    components_df = find_connected_components(
        frame(spark, "node long, other long", edges)
    )
    assert values(components_df) == sorted(
        (node, root) for node, root in roots.items() if node != root
    )


@pytest.mark.parametrize(("size", "percent"), [(4, 85), (1, 60)])
def test_near_duplicates_across_many_cells_match_reference(
    spark, monkeypatch, size, percent
):
    monkeypatch.setattr(cells, "CELL_SHINGLES", 6000)
    rng = random.Random(size)
    footer = generate_prose(99, 12).split()
    texts = [
        generate_prose(seed, rng.randrange(1, 120)).split() + footer
        for seed in range(12)
    ]
    for _ in range(220):
        words = list(rng.choice(texts))
        position = rng.randrange(len(words))
        words[position : position + rng.randrange(3)] = rng.choices(
            ["THE", "the", f"x{len(texts)}"], k=rng.randrange(3)
        )
        texts.append(words)
    texts_by_id = {
        doc_id: " ".join(words)
        for doc_id, words in zip(rng.sample(range(-99, 999), len(texts)), texts)
    }
    docs = documents(spark, texts_by_id)
    expected = brute_force.jaccard_rows(texts_by_id, size, percent)
    assert (
        values(jaccard.jaccard_join(docs, size, percent), *RESULT_COLUMNS) == expected
    )
    deduplicated_df = jaccard.drop_near_duplicates(docs, size, percent)
    assert values(deduplicated_df, "doc_id") == sorted(
        {component_id for _, _, component_id, _ in expected}
    )


def test_deduplicating_large_cluster_avoids_comparing_all_cell_pairs(
    spark, monkeypatch
):
    call_counts, original_links = [], cells._links

    def links_spy(cells_df, pairs_df, percent):
        call_counts.append((cells_df.count(), pairs_df.count()))
        return original_links(cells_df, pairs_df, percent)

    monkeypatch.setattr(cells, "CELL_SHINGLES", 8000)
    monkeypatch.setattr(cells, "_links", links_spy)
    words = generate_prose(1, 400).split()
    texts = {
        n: " ".join([*words[:n], f"edit{n}", *words[n + 1 :]]) for n in range(400)
    } | {400: generate_prose(2, 400)}
    assert values(jaccard.drop_near_duplicates(documents(spark, texts)), "doc_id") == [
        0,
        400,
    ]
    n_cells, n_pairs = zip(*call_counts)
    assert max(n_cells) > 40 and sum(n_pairs) < 5 * max(n_cells)


def test_threshold_is_inclusive_and_documents_sharing_a_template_link_only_if_similar(
    spark,
):
    def build_text(shared_prefix: str, unique_prefix: str) -> str:
        return " ".join(
            [f"{shared_prefix}{n}" for n in range(17)]
            + [f"{unique_prefix}{n}" for n in range(3) if unique_prefix]
        )

    texts = {
        1: build_text("a", "p"),
        2: build_text("a", "q"),
        3: build_text("a", ""),
        4: build_text("b", "r"),
        5: build_text("b", "s"),
    }
    joined_df = jaccard.jaccard_join(
        documents(spark, texts), shingle_words=1, percent=85
    )
    assert values(joined_df, *RESULT_COLUMNS) == [
        (1, 20, 1, 1),
        (2, 20, 1, 1),
        (3, 17, 1, 2),
        (4, 20, 4, 0),
        (5, 20, 5, 0),
    ]


LONG_TEXT = " ".join(f"w{n}" for n in range(100_000))
EDGE_CASE_DOCS = [
    (None, "a b"),
    (1, None),
    (2, " "),
    (2, " "),
    (3, "A b"),
    (3, "A b"),
    (4, "a\nb"),
    (5, "a b b"),
    (6, "É"),
]
EDGE_CASE_DOCS += [(7, "é"), (8, LONG_TEXT), (9, f"{LONG_TEXT} more")]


def test_handles_edge_case_rows(spark):
    joined_df = jaccard.jaccard_join(
        with_conflicting_columns(documents(spark, EDGE_CASE_DOCS), "component_id")
    )
    assert_columns_preserved(joined_df.collect())
    assert values(joined_df, *RESULT_COLUMNS) == [
        (None, None, None, None),
        (1, 0, 1, 0),
        *[(2, 0, 2, 0)] * 2,
        *[(3, 1, 3, 2)] * 2,
        (4, 1, 3, 2),
        (5, 1, 5, 0),
        (6, 1, 6, 0),
        (7, 1, 7, 0),
        (8, 99_996, 8, 1),
        (9, 99_997, 8, 1),
    ]


def test_drop_near_duplicates_keeps_one_unmodified_row_per_cluster(spark):
    docs = with_conflicting_columns(documents(spark, EDGE_CASE_DOCS), "component_id")
    deduplicated_df = jaccard.drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert values(deduplicated_df, "doc_id", "component_id") == [
        (doc_id, "mine") for doc_id in (None, 1, 2, 2, 3, 5, 6, 7, 8)
    ]


def test_handles_empty_input(spark):
    assert jaccard.jaccard_join(documents(spark, [])).collect() == []
