"""Vectorized word tokenization for batches of texts, with 64-bit hashing of words and n-grams."""

import re
from array import array
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa

from hearthbook.llm.arrays import (
    lengths_to_bounds,
    flatten_bytes,
    bounds_to_row_indices,
    ranges,
    run_bounds,
    to_string_array,
)


def byte_class(pattern: bytes) -> bytes:
    """Build a translation table that maps bytes matching a regex character class to 1 and all others to 0."""
    return bytes(bool(re.fullmatch(pattern, bytes([value]))) for value in range(256))


def translate_bytes(data: np.ndarray, table: bytes) -> np.ndarray:
    return np.frombuffer(data.tobytes().translate(table), np.uint8)


# Word alphabets: any byte except ASCII whitespace, or ASCII alphanumerics plus all non-ASCII bytes.
NON_WHITESPACE = byte_class(rb"[^\x20\x09-\x0D]")
WORD_BYTES = byte_class(rb"[0-9A-Za-z\x80-\xFF]")
LOW_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)


@dataclass(frozen=True)
class Words:
    """The flattened words of a batch of texts. The words of text `i` are `tokens[bounds[i]:bounds[i + 1]]`.

    `first_bytes` and `sizes` hold each word's byte offset and length in `data`. `inside` is a boolean mask of the bytes
    that belong to a word.
    """

    data: np.ndarray
    inside: np.ndarray
    first_bytes: np.ndarray
    sizes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array | pa.ChunkedArray, alphabet: bytes) -> "Words":
        data, text_bounds = flatten_bytes(texts)
        word_mask = translate_bytes(data, alphabet).view(bool)
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = word_mask[1:] != word_mask[:-1]
        is_boundary[text_bounds] = True
        first_bytes = np.flatnonzero(word_mask & is_boundary[:-1])
        last_bytes = np.flatnonzero(word_mask & is_boundary[1:])
        return cls(
            data,
            word_mask,
            first_bytes,
            last_bytes + 1 - first_bytes,
            np.searchsorted(first_bytes, text_bounds),
        )

    @cached_property
    def tokens(self) -> pa.Array:
        return to_string_array(self.data[self.inside], lengths_to_bounds(self.sizes))

    @cached_property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    @cached_property
    def owners(self) -> np.ndarray:
        return bounds_to_row_indices(self.bounds)

    @cached_property
    def remaining(self) -> np.ndarray:
        """The number of words from each word (inclusive) to the end of its text."""
        return np.repeat(self.bounds[1:], self.counts) - np.arange(len(self.sizes))

    @cached_property
    def encoded(self) -> pa.DictionaryArray:
        return self.tokens.dictionary_encode()

    def per_word(self, func: Callable[[pa.Array], object]) -> np.ndarray:
        """Return one value per word, evaluating `func` on the distinct words only."""
        return np.asarray(func(self.encoded.dictionary))[
            self.encoded.indices.to_numpy()
        ]

    @cached_property
    def hashes(self) -> np.ndarray:
        return _hash_bytes(self.data, self.first_bytes, self.sizes)

    def windows(self, size: int) -> np.ndarray:
        """Hash the n-gram of `size` words starting at each word. The result is invalid where `remaining < size`."""
        return sliding_reduce(self.hashes, size, combine) + np.uint64(size)


def hash_strings(values: pa.Array) -> np.ndarray:
    """Hash each string with the same hash function as `Words.hashes`."""
    data, bounds = flatten_bytes(values)
    return _hash_bytes(data, bounds[:-1], np.diff(bounds))


def sliding_uint64_view(data: np.ndarray) -> np.ndarray:
    """Return the little-endian uint64 at every byte offset, zero-padded to allow reads slightly past the end."""
    return np.ndarray(
        len(data) + 9, "<u8", np.append(data, np.zeros(16, np.uint8)), strides=1
    )


def _hash_bytes(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Hash slices of `data` in 8-byte lanes. Most words fit in a single lane.

    Each lane is mixed with the number of bytes remaining, which makes the sum of the lane hashes order-sensitive.
    """
    lanes = sliding_uint64_view(data)

    def hash_lanes(lane_starts: np.ndarray, left: np.ndarray) -> np.ndarray:
        return combine(
            combine(lanes[lane_starts] & LOW_BYTE_MASKS.take(left, mode="clip"), left),
            left,
        )

    hashes = hash_lanes(starts, sizes)
    long_indices = np.flatnonzero(sizes > 8)
    extra_lane_counts = (sizes[long_indices] - 1) // 8
    slice_indices = np.repeat(long_indices, extra_lane_counts)
    offsets = 8 * ranges(np.ones_like(extra_lane_counts), extra_lane_counts)
    np.add.at(
        hashes,
        slice_indices,
        hash_lanes(starts[slice_indices] + offsets, sizes[slice_indices] - offsets),
    )
    return hashes


def combine(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Combine two hash arrays element-wise. The result is order-sensitive; the multipliers come from SplitMix64."""
    mixed = left * np.uint64(0x9E3779B97F4A7C15)
    mixed += right.view(np.uint64)
    mixed ^= mixed >> np.uint64(32)
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> np.uint64(29)
    return mixed


def sliding_reduce(
    values: np.ndarray, size: int, merge: Callable[[np.ndarray, np.ndarray], np.ndarray]
) -> np.ndarray:
    """Reduce each sliding window of `size` values by repeated doubling. The halves of the last merge may overlap."""
    width = 1
    while width < size:
        step = min(width, size - width)
        values = merge(values, np.roll(values, -step))
        width = width + step
    return values


def count_occurrences(
    hashes: np.ndarray, group_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each hash's frequency within its group, and a mask of the first occurrences in each group."""
    keys = combine(hashes, group_ids)
    order = np.argsort(keys)
    bounds = run_bounds(keys[order])
    counts = np.empty(len(keys), np.int64)
    is_first = np.zeros(len(keys), bool)
    counts[order] = np.repeat(np.diff(bounds), np.diff(bounds))
    is_first[np.minimum.reduceat(order, bounds[:-1])] = True
    return counts, is_first


class TokenCache:
    """Caches the token ids of encoded words. The whole cache is cleared once it exceeds `capacity` bytes."""

    ENTRY_BYTES = 130

    def __init__(
        self,
        encode: Callable[[list[str]], Iterable[Sequence[int]]],
        capacity: int = 48 * 2**20,
    ) -> None:
        self._encode, self._capacity = encode, capacity
        self._known: dict[str, bytes] = {}
        self._size = 0

    def ids(self, words: pa.DictionaryArray) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids of all words and the offsets that delimit each word's ids."""
        if self._size > self._capacity:
            self._known, self._size = {}, 0
        cache = self._known
        distinct_words = words.dictionary.to_numpy(zero_copy_only=False).tolist()
        misses = [word for word in distinct_words if word not in cache]
        packed_ids = (
            [array("i", ids).tobytes() for ids in self._encode(misses)]
            if misses
            else []
        )
        cache.update(zip(misses, packed_ids))
        self._size += (
            self.ENTRY_BYTES * len(misses)
            + sum(map(len, misses))
            + sum(map(len, packed_ids))
        )
        data, bounds = flatten_bytes(
            pa.array([cache[word] for word in distinct_words], pa.large_binary()).take(
                words.indices
            )
        )
        return data.view(np.int32), bounds // 4
