import random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from hearthbook.errors import ConfigError
from hearthbook.llm.arrays import lengths_to_bounds
from hearthbook.llm.fenwick import FenwickForest
from hearthbook.llm.infill import InfillConfig
from tests.llm import plain_tokens
from tests.llm.support import (
    assert_columns_preserved,
    documents,
    generate_prose,
    with_conflicting_columns,
)
from tests.support import get_shuffle_row_counts, values

RESULT_COLUMNS = ("n_units", "form", "prefix_chars", "middle_chars", "output")


@given(
    st.lists(
        st.lists(st.tuples(st.integers(0, 3), st.integers(0, 9)), max_size=40),
        max_size=5,
    ),
    st.integers(0, 60),
)
def test_fenwick_forest_matches_cumulative_sums(trees, target):
    forest = FenwickForest(
        np.array(sum(trees, []), int).reshape(-1, 2),
        lengths_to_bounds([*map(len, trees)]),
    )
    positions, prefix_sums = forest.descend(np.full(len(trees), target))
    for rows, total, position, prefix_sum in zip(
        trees, forest.totals(), positions, prefix_sums, strict=True
    ):
        cumulative_sums = np.cumsum([(0, 0), *rows], axis=0)
        assert position == (cumulative_sums[1:, 0] < target).sum()
        assert [*total, *prefix_sum] == [
            *cumulative_sums[-1],
            *cumulative_sums[position],
        ]


@pytest.mark.parametrize(
    ("unit", "block_bytes"),
    [("word", 1), ("word", 5), ("word", 128), ("char", 3), ("line", 7)],
)
def test_transform_matches_reference_and_round_trips(spark, unit, block_bytes):
    rng = random.Random(block_bytes)
    fragments = [
        "a",
        "long" * 5,
        " ",
        "  ",
        "\n",
        "\r\n",
        "\x0b",
        "\xa0",
        "é",
        "語",
        "😀",
        "<",
        "<P",
        "M>",
        "\0",
    ]
    texts = {
        doc_id: "".join(rng.choices(fragments, k=rng.choice([0, 1, 2, 9, 70])))
        for doc_id in range(-50, 400)
    }
    config = InfillConfig(unit, percent=90, block_bytes=block_bytes)
    result_df = config.transform(documents(spark, texts))
    assert values(result_df, "doc_id", *RESULT_COLUMNS) == [
        (doc_id, *plain_tokens.reference_infill(doc_id, text, unit, 90))
        for doc_id, text in texts.items()
    ]
    assert (
        dict(
            result_df.select(
                "doc_id", config.restored(F.col("output"), F.col("form"))
            ).collect()
        )
        == texts
    )
    assert set(values(result_df, "form")) == {"plain", "psm", "spm"}
    assert get_shuffle_row_counts(result_df) == []


def test_handles_edge_case_rows(spark):
    rows = [
        (None, "no id"),
        (1, None),
        (2, ""),
        (3, "a <M> b"),
        (4, "twice"),
        (4, "twice"),
        (5, generate_prose(5, 300_000)),
    ]
    result_df = InfillConfig(percent=100).transform(
        with_conflicting_columns(documents(spark, rows), *RESULT_COLUMNS)
    )
    assert values(result_df, "doc_id", *RESULT_COLUMNS) == [
        (doc_id, *plain_tokens.reference_infill(doc_id, text, percent=100))
        for doc_id, text in rows
    ]
    assert_columns_preserved(result_df.collect())


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_handles_empty_or_all_null_input(spark, rows):
    assert values(
        InfillConfig().transform(documents(spark, rows)), "n_units", "output"
    ) == [(0, "")] * len(rows)


@pytest.mark.parametrize(
    "markers",
    [("a", "a", "b"), ("<p>", "<<p>>", "m"), ("ab", "bc", "m"), ("##", "s", "m")],
)
def test_rejects_ambiguous_markers(markers):
    with pytest.raises(ConfigError):
        InfillConfig(markers=markers)
