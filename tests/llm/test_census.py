import random

import numpy as np
import pyarrow as pa
import pytest

from hearthbook.llm import census
from hearthbook.llm.census import (
    BLOCK_BYTES,
    FIRST_DOCUMENT_DTYPES,
    MAX_FAN_OUT,
    UPPER_COUNT_DTYPES,
    Census,
)
from hearthbook.llm.jaccard import jaccard_join
from hearthbook.llm.substrings import remove_duplicate_substrings
from tests.llm import brute_force
from tests.llm.support import documents
from tests.support import values


def make_counter_entries(counter: Census, hashes: np.ndarray) -> dict:
    return {
        "key": counter.keys(hashes),
        "count": np.ones(len(hashes), np.int8),
        "first": np.zeros(len(hashes), int),
    }


@pytest.mark.parametrize("layout", [UPPER_COUNT_DTYPES, FIRST_DOCUMENT_DTYPES])
def test_block_fan_out_is_bounded_at_100_tb(layout):
    counter = Census(10**14 // BLOCK_BYTES, layout)
    hashes = np.random.default_rng(1).integers(2**64, size=440_000, dtype=np.uint64)
    sender = counter.blocks - 1
    entries = make_counter_entries(counter, hashes)
    assert len(counter.hops) == 3
    for hop in counter.hops:
        rows = hop.ask(sender, entries)
        sender = rows["receiver"][0].as_py()
        entries = hop.unpack(rows)
        assert len(rows) <= MAX_FAN_OUT and entries["count"].sum() == len(hashes)


def test_hot_key_is_partially_aggregated_at_each_hop():
    counter = Census(1000, UPPER_COUNT_DTYPES, max_fan_out=10)
    nodes = dict.fromkeys(
        range(1000), make_counter_entries(counter, np.array([2**63 + 12345], np.uint64))
    )
    for hop in counter.hops:
        rows = pa.concat_tables(
            hop.ask(sender, entries) for sender, entries in nodes.items()
        )
        receivers = rows["receiver"].to_numpy()
        assert np.bincount(receivers).max() == 10
        nodes = {
            receiver: hop.unpack(rows.filter(receivers == receiver))
            for receiver in set(receivers.tolist())
        }
    assert [entries["count"].sum() for entries in nodes.values()] == [1000]


def test_operators_match_brute_force_with_three_hops(spark, monkeypatch):
    monkeypatch.setattr(census, "MAX_FAN_OUT", 2)
    rng = random.Random(1)
    texts = {
        doc_id: " ".join(rng.choices("abcd", k=rng.randrange(10)))
        for doc_id in range(150)
    }
    docs_df = documents(spark, texts)
    deduplicated = values(remove_duplicate_substrings(docs_df, 5), "doc_id", "text")
    assert {
        doc_id: text.split() for doc_id, text in deduplicated
    } == brute_force.deduplicate_word_spans(texts, 5)
    joined = values(
        jaccard_join(docs_df, 2, 75), "doc_id", "n_shingles", "component_id", "n_links"
    )
    assert joined == brute_force.jaccard_rows(texts, 2, 75)
