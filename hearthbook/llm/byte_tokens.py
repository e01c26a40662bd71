"""Wrappers for public byte-preserving tokenizers that speed up encoding by caching the token ids of frequent words.

In both byte-level BPE and SentencePiece BPE, a token never extends from a visible character into a space or line feed.
Texts are therefore split into *words* at those boundaries, and only the words missing from a worker's cache are passed
to the underlying library. The resulting ids are identical to those from encoding the full text.
"""

import json
import re
from abc import ABC, abstractmethod
from functools import cached_property
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import sentencepiece
import tokenizers

from hearthbook.errors import ConfigError
from hearthbook.llm.arrays import (
    lengths_to_bounds,
    flatten_bytes,
    ranges,
    to_string_array,
)
from hearthbook.llm.piece_model import DUMMY_PREFIX, NORMALIZER, PieceType, PieceModel
from hearthbook.llm.words import LOW_BYTE_MASKS, sliding_uint64_view, combine

# The cache key packs a word's bytes and length into two 64-bit halves. Longer words are rare and are not cached.
KEY_BYTES = 15
# The tokenizers library is fastest on texts of about this many words.
RUN_WORDS = 128


class ByteTokenizer(ABC):
    """Base class for broadcastable tokenizers. `sizes` holds the byte length of each token id.

    Each worker lazily builds the underlying tokenizer and a word cache with 2**`slot_bits` slots of 40 bytes each.
    """

    def __init__(self, sizes: list[int], slot_bits: int) -> None:
        self.sizes = np.array(sizes)
        self._slot_bits = slot_bits
        self._pool = np.zeros(0, np.min_scalar_type(len(sizes) - 1))
        self._used = 0
        self._slots = np.zeros((0, 3), np.uint64)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids of all texts, and the per-text offsets."""
        data, text_bounds = flatten_bytes(texts)
        is_boundary = np.append(_word_start_mask(data), True)
        is_boundary[text_bounds] = True
        word_bounds = np.flatnonzero(is_boundary)
        pool_offsets, counts = self._pooled(data, word_bounds)
        return (
            self._pool.take(ranges(pool_offsets, counts)),
            lengths_to_bounds(counts)[np.searchsorted(word_bounds, text_bounds)],
        )

    def _pooled(
        self, data: np.ndarray, bounds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's pool offset and token count. Cache misses are encoded and overwrite their hash slot."""
        self._make_room(len(data))
        starts = bounds[:-1]
        sizes = np.diff(bounds)
        uint64_view = sliding_uint64_view(data)
        head = uint64_view[starts] & LOW_BYTE_MASKS.take(sizes, mode="clip")
        tail = uint64_view[starts + 8] & LOW_BYTE_MASKS.take(sizes - 8, mode="clip") | (
            sizes << 56
        ).view(np.uint64)
        slots = (combine(head, tail) >> np.uint64(64 - self._slot_bits)).view(np.int64)
        cached_head, cached_tail, entries = self._slots.take(slots, axis=0).T
        misses = np.flatnonzero(
            (cached_head != head) | (cached_tail != tail) | (sizes > KEY_BYTES)
        )
        if len(misses):
            words = to_string_array(data, bounds).take(misses).dictionary_encode()
            entries[misses] = self._added(*self._encode_words(words.dictionary))[
                words.indices.to_numpy()
            ]
            cacheable = misses[sizes[misses] <= KEY_BYTES]
            self._slots[slots[cacheable]] = np.column_stack(
                [head[cacheable], tail[cacheable], entries[cacheable]]
            )
        return entries.view(np.int64) >> 32, entries.view(np.int64) & 0xFFFFFFFF

    def _make_room(self, n_ids: int) -> None:
        """Reset the cache if the pool cannot hold `n_ids` more ids."""
        if self._used + n_ids > len(self._pool):
            self._pool, self._used = (
                np.empty(max(n_ids, 8 << self._slot_bits), self._pool.dtype),
                0,
            )
            self._slots = np.zeros((1 << self._slot_bits, 3), np.uint64)

    def _added(self, ids: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Append token ids to the pool and return each word's offset and token count, packed into one integer."""
        start, self._used = self._used, self._used + len(ids)
        self._pool[start : self._used] = ids
        return (start + bounds[:-1]) << 32 | np.diff(bounds)

    @abstractmethod
    def _encode_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode each word independently with the underlying library, returning flattened ids and per-word offsets."""


def _word_start_mask(data: np.ndarray) -> np.ndarray:
    """Flag spaces and line feeds that follow a character known to be neither whitespace nor the space marker.

    Outside ASCII, those characters all lie in U+0080 to U+00BF (lead byte C2) or U+1000 to U+3FFF (lead bytes E1-E3).
    """
    is_start = np.zeros(len(data), bool)
    is_start[1:] = ((data[1:] == ord(" ")) | (data[1:] == ord("\n"))) & (
        data[:-1] > ord(" ")
    )
    is_start[2:] &= data[:-2] != 0xC2
    is_start[3:] &= (data[:-3] < 0xE1) | (data[:-3] > 0xE3)
    return is_start


class ByteLevelTokenizer(ByteTokenizer):
    """A byte-level BPE tokenizer from a `tokenizers` file. Rejects configs that alter input or split it differently.

    If `special_tokens` is set, special token strings map to their special ids; otherwise they are plain text.
    """

    def __init__(
        self, path: str | Path, special_tokens: bool = False, slot_bits: int = 21
    ) -> None:
        self._content = Path(path).read_text(encoding="utf-8")
        self._special_tokens = special_tokens
        config = json.loads(self._content)
        model = config["model"]
        added_tokens = config["added_tokens"]
        pre_tokenizer = config["pre_tokenizer"] or {}
        if not (
            pre_tokenizer.get("type") == "ByteLevel"
            and pre_tokenizer.get("use_regex", True)
            and not pre_tokenizer["add_prefix_space"]
            and not any(
                config[step] for step in ("normalizer", "truncation", "padding")
            )
            and not any(
                model.get(option)
                for option in (
                    "dropout",
                    "continuing_subword_prefix",
                    "end_of_word_suffix",
                )
            )
            and set(tokenizers.pre_tokenizers.ByteLevel.alphabet())
            <= set(model["vocab"])
            and not any(
                token["lstrip"]
                or token["rstrip"]
                or re.search(r"\S\s", token["content"])
                for token in added_tokens
            )
        ):
            raise ConfigError(f"{path} is no plain byte-level BPE tokenizer")
        sizes = {token_id: len(token) for token, token_id in model["vocab"].items()}
        sizes |= {token["id"]: len(token["content"].encode()) for token in added_tokens}
        super().__init__(
            [sizes.get(token_id, 0) for token_id in range(max(sizes) + 1)], slot_bits
        )

    @cached_property
    def _library(self) -> tokenizers.Tokenizer:
        tokenizer = tokenizers.Tokenizer.from_str(self._content)
        tokenizer.encode_special_tokens = not self._special_tokens
        return tokenizer

    def _encode_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode words in runs, concatenated only at safe word boundaries, then split the ids by byte offset."""
        data, bounds = flatten_bytes(words)
        is_run_boundary = ~np.append(_word_start_mask(data), False)[bounds]
        is_run_boundary[::RUN_WORDS] = True
        runs = to_string_array(data, bounds[is_run_boundary]).to_pylist()
        encoded = (
            self._library.encode_batch_fast([run], add_special_tokens=False)[0].ids
            for run in runs
        )
        ids = np.fromiter(chain.from_iterable(encoded), np.int64)
        return ids, np.searchsorted(lengths_to_bounds(self.sizes[ids]), bounds)


class SentencePieceTokenizer(ByteTokenizer):
    """A SentencePiece BPE tokenizer with byte fallback. The model's dummy prefix (leading space) is disabled.

    Encoding is lossless except for the space marker U+2581, which becomes a space. Other model types are rejected.
    """

    def __init__(self, path: str | Path, slot_bits: int = 21) -> None:
        self._content = Path(path).read_bytes()
        model = PieceModel.parse(self._content)
        has_cross_word_pieces = any(
            re.search("[^ ][ \n]", piece.text) for piece in model.pieces
        )
        if (
            has_cross_word_pieces
            or model.squeeze_spaces
            or not (model.is_bpe and model.byte_fallback)
        ):
            raise ConfigError(
                f"{path} is no BPE model that keeps words apart and spells out every byte"
            )
        sizes = [
            1 if piece.kind == PieceType.BYTE else len(piece.text.encode())
            for piece in model.pieces
        ]
        super().__init__(sizes, slot_bits)

    @cached_property
    def _library(self) -> sentencepiece.SentencePieceProcessor:
        # Protobuf merges concatenated messages, so appending these bytes overrides the dummy prefix setting.
        no_leading_space = bytes([NORMALIZER << 3 | 2, 2, DUMMY_PREFIX << 3, False])
        return sentencepiece.SentencePieceProcessor(
            model_proto=self._content + no_leading_space
        )

    def _encode_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        encoded = self._library.encode(words.to_pylist(), num_threads=1)
        return np.fromiter(chain.from_iterable(encoded), np.int64), lengths_to_bounds(
            [*map(len, encoded)]
        )
