import random

import pytest

from hearthbook.llm.decontamination import find_contamination
from tests.llm import brute_force
from tests.llm.support import (
    assert_columns_preserved,
    documents,
    generate_prose,
    with_conflicting_columns,
)
from tests.support import frame, values

ITEMS_SCHEMA = "item_id long, text string"


@pytest.mark.parametrize("window", [3, 8])
def test_matches_reference_on_small_vocabulary(spark, window):
    rng = random.Random(window)
    fragments = ["a ", "B, ", "b_", "é-", "É ", "7\n"]

    def random_text(max_fragments: int) -> str:
        return "".join(
            rng.choices(fragments, [9, 5, 4, 1, 1, 1], k=rng.randrange(max_fragments))
        )

    items = {item_id: random_text(14) for item_id in range(20)}
    texts = {doc_id: random_text(70) for doc_id in range(150)}
    result_df = find_contamination(
        documents(spark, texts), frame(spark, ITEMS_SCHEMA, list(items.items())), window
    )
    windows = brute_force.benchmark_windows(items, window)
    expected = [
        (doc_id, *brute_force.measure_contamination(text, windows))
        for doc_id, text in texts.items()
    ]
    assert values(result_df, "doc_id", "n_words", "n_hit", "item_ids") == expected


def test_flags_five_percent_word_overlap_at_any_position(spark):
    item = generate_prose(1, 15)
    texts = {
        n: f"{generate_prose(n, n)} {item.upper()}" for n in (285, 286, 200_000)
    } | {0: " ".join(item.split()[:12])}
    result_df = find_contamination(
        documents(spark, texts), frame(spark, ITEMS_SCHEMA, [(1, item)])
    )
    assert values(result_df, "doc_id", "hit_spans", "contaminated") == [
        (0, [], False),
        (285, [(285, 300)], True),
        (286, [(286, 301)], False),
        (200_000, [(200_000, 200_015)], False),
    ]


def test_handles_edge_case_rows(spark):
    items = frame(
        spark,
        ITEMS_SCHEMA,
        [(1, "two words"), (1, "two words"), (None, "nameless"), (2, None), (3, "?!")],
    )
    rows = [
        (None, "two words"),
        (1, None),
        (2, ""),
        (3, "nameless one"),
        (3, "nameless one"),
        (3, "words two"),
    ]
    docs = with_conflicting_columns(documents(spark, rows), "n_hit", "item_id")
    result_df = find_contamination(
        docs, with_conflicting_columns(items, "doc_id", "windows")
    )
    assert_columns_preserved(result_df.collect())
    assert values(
        result_df, "doc_id", "n_words", "n_hit", "item_ids", "contaminated"
    ) == [
        (None, 2, 2, [1], True),
        (1, 0, 0, [], False),
        (2, 0, 0, [], False),
        (3, 2, 0, [], False),
        *[(3, 2, 1, [], True)] * 2,
    ]


def test_handles_empty_documents_or_benchmark_table(spark):
    assert values(
        find_contamination(
            documents(spark, {1: "a b"}), frame(spark, ITEMS_SCHEMA, [])
        ),
        "n_hit",
    ) == [0]
    assert (
        find_contamination(
            documents(spark, []), frame(spark, ITEMS_SCHEMA, [(1, "a b")])
        ).collect()
        == []
    )
