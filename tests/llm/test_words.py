import re
from itertools import product

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from hearthbook.llm.words import NON_WHITESPACE, Words, hash_strings


@settings(deadline=None, database=None)
@given(st.lists(st.text("aab\0é😀 \n", max_size=40), max_size=6))
def test_tokens_match_regex_split_and_hashes_are_position_independent(texts):
    expected = [re.findall(r"[^ \n]+", text) for text in texts]
    words = Words.of(pa.array(["cut off", *texts], pa.string())[1:], NON_WHITESPACE)
    tokens = words.tokens.to_pylist()
    hashes = words.hashes.tolist()
    assert tokens == [word for matches in expected for word in matches]
    assert words.counts.tolist() == [len(matches) for matches in expected]
    assert hashes == [hash_strings(pa.array([word]))[0] for word in tokens]
    assert len(set(hashes)) == len(set(tokens))


def test_strings_differing_only_in_length_or_chunk_order_do_not_collide():
    ascii_chars = [chr(code) for code in range(128)]
    strings = {
        *(char * length for char in "\0a" for length in range(2000)),
        *("".join(chunks) for chunks in product(["a" * 8, "b" * 8], repeat=14)),
        *(
            f"{'x' * i}{first}{'x' * 7}{second}{'x' * (7 - i)}"
            for i in range(8)
            for first in ascii_chars
            for second in ascii_chars
        ),
    }
    hashes = hash_strings(pa.array(list(strings)))
    assert len(np.unique(hashes)) == len(strings)
    bit_frequencies = np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64).mean(axis=0)
    assert np.abs(bit_frequencies - 0.5).max() < 0.01
