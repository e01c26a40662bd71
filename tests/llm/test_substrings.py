import random

import pytest

from hearthbook.errors import ConfigError
from hearthbook.llm.substrings import remove_duplicate_substrings
from tests.llm import brute_force
from tests.llm.support import (
    assert_columns_preserved,
    documents,
    generate_prose,
    with_conflicting_columns,
)
from tests.support import values


@pytest.mark.parametrize("window", [2, 7, 12])
def test_matches_reference_on_small_vocabulary(spark, window):
    rng = random.Random(window)
    fragments = ["a ", "b ", "a\t", "b\n", "é\x0b", "A  "]
    texts = {
        doc_id: "".join(rng.choices(fragments, [9, 9, 1, 1, 1, 1], k=rng.randrange(60)))
        for doc_id in range(-40, 80)
    }
    rows = values(
        remove_duplicate_substrings(documents(spark, texts), window),
        "doc_id",
        "text",
        "longest_repeat",
    )
    assert {
        doc_id: brute_force.split_words(text) for doc_id, text, _ in rows
    } == brute_force.deduplicate_word_spans(texts, window)
    assert {
        doc_id: longest_repeat for doc_id, _, longest_repeat in rows
    } == brute_force.longest_repeat_lengths(texts, window)


def test_removes_only_later_full_window_duplicates_and_preserves_whitespace(spark):
    passage = generate_prose(1, 110)
    filler = generate_prose(2, 200_000)
    partial_window = " ".join(passage.split()[:49])
    texts = {
        1: passage,
        2: f"Title\n\n{passage}\n  the end\n",
        3: partial_window,
        4: f"{filler} {passage}",
    }
    assert values(
        remove_duplicate_substrings(documents(spark, texts)),
        "doc_id",
        "text",
        "removed",
        "longest_repeat",
    ) == [
        (1, passage, [], 100),
        (2, "Title\n\nthe end\n", [(1, 111)], 100),
        (3, partial_window, [], 0),
        (4, f"{filler} ", [(200_000, 200_110)], 100),
    ]


def test_handles_edge_case_rows(spark):
    rows = [
        (None, "x y z"),
        (1, None),
        (2, ""),
        (3, "x y z"),
        (3, "x y z"),
        (4, "x y z"),
        (4, "p q r p q r"),
    ]
    deduplicated_df = remove_duplicate_substrings(
        with_conflicting_columns(
            documents(spark, [*rows, (4, "x y z")]), "removed", "N_WORDS"
        ),
        window=3,
    )
    assert_columns_preserved(deduplicated_df.collect())
    assert values(deduplicated_df, "doc_id", "text", "n_words", "n_removed") == [
        (None, "x y z", 3, 0),
        (1, "", 0, 0),
        (2, "", 0, 0),
        *[(3, "x y z", 3, 0)] * 2,
        *[(4, "", 3, 3)] * 2,
        (4, "p q r p q r", 6, 0),
    ]


def test_handles_empty_input_and_rejects_single_word_window(spark):
    assert remove_duplicate_substrings(documents(spark, [])).collect() == []
    with pytest.raises(ConfigError):
        remove_duplicate_substrings(documents(spark, []), window=1)
