"""Align the tokens that two tokenizers produce for the same text, as needed for cross-vocabulary distillation.

Both tokenizers encode the same bytes: a leading space plus the text. A *group* ends at every token boundary they share.
Two tokens with overlapping byte spans form a *link*, and each id pair is counted once per document that links it.

Rows are first deduplicated on the full text, so each distinct text is tokenized and aligned once and its pairs are
weighted by its number of copies. Copies are pre-aggregated map-side before that shuffle, and the metrics are joined
back with a salted join that carries no text, so even a text shared by a third of all rows causes no skew.
"""

import math
from collections.abc import Sequence
from functools import partial, reduce
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hearthbook.llm import arrays
from hearthbook.llm.byte_tokens import (
    ByteLevelTokenizer,
    ByteTokenizer,
    SentencePieceTokenizer,
)
from hearthbook.llm.columns import temp_column_name, text_or_empty
from hearthbook.llm.joins import salted_join, checkpoint_and_free_shuffles
from hearthbook.llm.vocabularies import BYTE_LEVEL_BPE, PIECE_MODEL, get_tokenizer_path

# Pair counts are broadcast in slices of about this many rows, with one pass over the alignments per slice. The number
# of pairs, and therefore of passes, is bounded by the vocabulary sizes regardless of corpus size.
MAX_PAIRS_PER_SLICE = 2_000_000
# Both tokenizers and the alignment share one worker's memory, so keep the word caches and chunks small.
CACHE_SLOT_BITS = 20
CHUNK_BYTES = 2**18


class Alignment(NamedTuple):
    """The `documents` with alignment metrics, and the corpus-wide `pairs`: `a_id`, `b_id`, `count` and `is_best`."""

    documents: DataFrame
    pairs: DataFrame


def align_tokens(
    docs: DataFrame,
    a: str | Path | None = None,
    b: str | Path | None = None,
    keep: Sequence[Column | str] = ("groups",),
    slice_pairs: int = MAX_PAIRS_PER_SLICE,
) -> Alignment:
    """Align each full text using the tokenizer files `a` and `b`, each a byte-level `.json` or a `.model`.

    The defaults are one of each type from TOKENIZER_DIR. Special token strings are treated as plain text. Adds:

    - `n_a`, `n_b`, `n_groups` and `n_links`: the token, group and link counts;
    - `count_sum`, the sum of the links' corpus counts, and `n_best`, the number of links with their A id's top count;
    - `groups`, the ids serialized as `a1,a2|b1;a3|b2,b3` (see `parse_alignment_groups`). This column is several times
      larger than the text, so use `keep` to replace it with derived expressions or to drop it.

    A text gets no tokens and zero metrics if it is null or empty, or if either tokenizer cannot encode it losslessly.
    Every row counts as a document, including duplicates and rows without an id. Empty input gives empty output. Other
    columns pass through unless an output column has the same name.
    """
    aligner = _Aligner(
        _load_tokenizer(a or get_tokenizer_path(BYTE_LEVEL_BPE)),
        _load_tokenizer(b or get_tokenizer_path(PIECE_MODEL)),
    )
    align_fn = partial(_align_batch, docs.sparkSession.sparkContext.broadcast(aligner))
    join_key = temp_column_name()
    text_hash = F.unhex(F.sha2(text_or_empty(), 256))

    texts = docs.groupBy(text_or_empty().alias("text")).agg(
        F.count("*").alias("copies")
    )
    computed = arrays.with_arrow_columns(
        texts, align_fn, aligner.schema, [F.col("text")], CHUNK_BYTES
    )
    internal_cols = [
        F.monotonically_increasing_id().alias("text_number"),
        "copies",
        "pairs",
        "times",
    ]
    aligned = checkpoint_and_free_shuffles(
        computed.select(
            text_hash.alias(join_key),
            "n_a",
            "n_b",
            "n_groups",
            "n_links",
            *keep,
            *internal_cols,
        )
    )

    pairs = checkpoint_and_free_shuffles(_count_pairs(aligned, len(aligner.b.sizes)))
    metrics = aligned.drop("copies", "pairs", "times").join(
        _aggregate_link_counts(aligned, pairs, slice_pairs), "text_number", "left"
    )
    metrics = metrics.drop("text_number").fillna(0, ["n_best", "count_sum"])
    return Alignment(
        salted_join(
            docs.withColumn(join_key, text_hash), metrics, join_key, ["doc_id"]
        ).drop(join_key),
        pairs.drop("pair"),
    )


def parse_alignment_groups(groups: Column | str = "groups") -> Column:
    """Parse serialized groups into an array of structs with the token id arrays `a` and `b`."""

    def parse_group(group: Column) -> Column:
        a_ids, b_ids = (
            F.split(F.substring_index(group, "|", side), ",").cast("array<int>")
            for side in (1, -1)
        )
        return F.struct(a_ids.alias("a"), b_ids.alias("b"))

    return F.transform(F.array_remove(F.split(groups, ";"), ""), parse_group)


def _load_tokenizer(path: str | Path) -> ByteTokenizer:
    return (
        SentencePieceTokenizer if Path(path).suffix == ".model" else ByteLevelTokenizer
    )(path, slot_bits=CACHE_SLOT_BITS)


def _count_pairs(aligned: DataFrame, b_vocab_size: int) -> DataFrame:
    """Count documents per pair. Tasks pre-aggregate, and each A id's window partition has at most one row per B id."""
    counts = (
        aligned.select(F.explode("pairs").alias("pair"), "copies")
        .groupBy("pair")
        .agg(F.expr("sum(copies) count"))
    )
    decoded = counts.selectExpr(
        "pair",
        f"int(pair DIV {b_vocab_size}) AS a_id",
        f"int(pair % {b_vocab_size}) AS b_id",
        "count",
    )
    return decoded.withColumn(
        "is_best", F.col("count") == F.max("count").over(Window.partitionBy("a_id"))
    )


def _aggregate_link_counts(
    aligned: DataFrame, pairs: DataFrame, slice_pairs: int
) -> DataFrame:
    """Compute `n_best` and `count_sum` per text. Links are aggregated map-side and never shuffled."""
    n_slices = max(1, math.ceil(pairs.count() / slice_pairs))
    links = aligned.select(
        "text_number", "times", F.posexplode("pairs").alias("place", "pair")
    )
    agg_exprs = F.expr("sum(IF(is_best, times[place], 0)) AS n_best"), F.expr(
        "sum(times[place] * count) AS count_sum"
    )

    def aggregate_slice(slice_index: int) -> DataFrame:
        pair_counts = pairs.filter(f"pmod(xxhash64(pair), {n_slices}) = {slice_index}")
        return checkpoint_and_free_shuffles(
            links.join(F.broadcast(pair_counts), "pair")
            .groupBy("text_number")
            .agg(*agg_exprs)
        )

    partial_sums = reduce(DataFrame.union, map(aggregate_slice, range(n_slices)))
    return partial_sums.groupBy("text_number").agg(
        *[F.sum(name).alias(name) for name in ("n_best", "count_sum")]
    )


class _TokenBatch(NamedTuple):
    """Flattened token `ids`, per-text offsets (`bounds`), and each token's end byte offset in the batch (`ends`)."""

    ids: np.ndarray
    bounds: np.ndarray
    ends: np.ndarray


class _Aligner:
    def __init__(self, a: ByteTokenizer, b: ByteTokenizer) -> None:
        self.a = a
        self.b = b
        self._n_pairs = len(a.sizes) * len(b.sizes)
        token_ids = range(max(len(a.sizes), len(b.sizes)))
        self._spellings = pa.array(
            [
                f"{token_id}{separator}"
                for token_id in token_ids
                for separator in (",", "|", ";", "")
            ]
        )

    @property
    def schema(self) -> str:
        """Output schema: each text's metrics, distinct integer-encoded `pairs`, and link count per pair (`times`)."""
        pair_type = "int" if self._n_pairs < 2**31 else "long"
        return f"n_a long, n_b long, n_groups long, n_links long, groups string, pairs array<{pair_type}>, times array<int>"

    def align(self, texts: pa.Array) -> dict:
        """Align a batch. Each span between adjacent token boundaries lies in one token per side, so it is one link."""
        a, b = self._tokens(texts)
        end_flags = np.zeros(a.ends.max(initial=0) + 1, np.uint8)
        end_flags[a.ends] = 1
        end_flags[b.ends] += 2
        link_end_flags = end_flags[end_flags > 0]
        a_indices, b_indices = (
            arrays.lengths_to_bounds(link_end_flags != other_only_flag)[:-1]
            for other_only_flag in (2, 1)
        )
        link_bounds = np.searchsorted(a_indices, a.bounds)

        key_offsets = np.arange(len(link_bounds)) * self._n_pairs
        keys = np.sort(
            np.repeat(key_offsets[:-1], np.diff(link_bounds))
            + a.ids[a_indices] * len(self.b.sizes)
            + b.ids[b_indices]
        )
        run_bounds = arrays.run_bounds(keys)
        distinct_keys = keys[run_bounds[:-1]]
        pair_bounds = np.searchsorted(distinct_keys, key_offsets)
        a_ends_group = end_flags[a.ends] == 3
        b_ends_group = end_flags[b.ends] == 3
        return {
            "n_a": np.diff(a.bounds),
            "n_b": np.diff(b.bounds),
            "n_groups": arrays.sums(a_ends_group, a.bounds),
            "n_links": np.diff(link_bounds),
            "groups": self._written(a, b, a_ends_group, b_ends_group),
            "pairs": arrays.lists(distinct_keys % self._n_pairs, pair_bounds),
            "times": arrays.lists(np.diff(run_bounds), pair_bounds),
        }

    def _tokens(self, texts: pa.Array) -> tuple[_TokenBatch, _TokenBatch]:
        """Encode each space-prefixed text with both tokenizers. Empty or lossily encoded texts get no tokens."""
        prefixed = pc.if_else(
            pc.equal(texts, ""), texts, pc.binary_replace_slice(texts, 0, 0, " ")
        )
        byte_lengths = pc.binary_length(prefixed).to_numpy()
        token_batches = []
        is_lossless = True
        for tokenizer in (self.a, self.b):
            ids, bounds = tokenizer.encode(prefixed)
            byte_offsets = arrays.lengths_to_bounds(tokenizer.sizes.take(ids))
            token_batches.append(
                _TokenBatch(ids.astype(np.int64), bounds, byte_offsets[1:])
            )
            is_lossless &= np.diff(byte_offsets[bounds]) == byte_lengths
        return (
            tuple(token_batches)
            if is_lossless.all()
            else self._tokens(pc.if_else(is_lossless, texts, ""))
        )

    def _written(
        self,
        a: _TokenBatch,
        b: _TokenBatch,
        a_ends_group: np.ndarray,
        b_ends_group: np.ndarray,
    ) -> pa.Array:
        """Serialize each text's groups in order, writing each group's A tokens before its B tokens."""
        n_b_before = np.append(0, np.flatnonzero(b_ends_group) + 1)[
            arrays.lengths_to_bounds(a_ends_group)[:-1]
        ]
        n_a_before = (np.flatnonzero(a_ends_group) + 1)[
            arrays.lengths_to_bounds(b_ends_group)[:-1]
        ]
        b_string_indices = 4 * b.ids + 2 * b_ends_group
        b_string_indices[b.bounds[b.bounds > 0] - 1] |= 3
        string_indices = np.empty(len(a.ids) + len(b.ids), np.int32)
        string_indices[np.arange(len(a.ids)) + n_b_before] = 4 * a.ids + a_ends_group
        string_indices[np.arange(len(b.ids)) + n_a_before] = b_string_indices
        data, bounds = arrays.flatten_bytes(self._spellings.take(string_indices))
        return arrays.to_string_array(data, bounds[a.bounds + b.bounds])


def _align_batch(aligner: Broadcast, texts: pa.Array) -> dict:
    return aligner.value.align(texts)
