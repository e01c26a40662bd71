"""Substring deduplication: remove passages that occur in an earlier document, found by doubling the window length.

A window can only be a duplicate if its parts are, so each level counts only the candidates left by the previous one:

1. Half windows. Each full window is represented by its minimizer, the half-length subwindow with the smallest hash.
   Equal windows have equal minimizers and adjacent windows usually share one, so few hashes are counted and no
   duplicate is missed.
2. Full windows whose minimizer is duplicated. This level determines which words are removed.
3. Windows of 2x, 4x, ... that length whose halves are both duplicated, until no candidates remain. These levels
   measure the length of the repeats and do not need the text.

Windows are compared by 64-bit hash: among n candidates, each has a false match probability of n / 2**64.
"""

from contextlib import ExitStack
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthbook.errors import ConfigError
from hearthbook.llm import arrays
from hearthbook.llm.census import FIRST_DOCUMENT_DTYPES, LookupFn, Census
from hearthbook.llm.columns import text_or_empty
from hearthbook.llm.joins import select_keyed_texts, releasing_shuffles, join_results
from hearthbook.llm.spans import SPANS_SCHEMA
from hearthbook.llm.words import (
    NON_WHITESPACE,
    Words,
    combine,
    count_occurrences,
    sliding_reduce,
)
from hearthbook.workspace import materialize, materialized

# A document's accumulated results, plus the word positions and hashes of its candidates for the next level.
LEVEL_SCHEMA = f"doc_id long, text_hash long, removed {SPANS_SCHEMA}, longest_repeat long, starts binary, hashes binary"


def remove_duplicate_substrings(docs: DataFrame, window: int = 50) -> DataFrame:
    """Remove every run of `window` words that also occurs in a document with a smaller `doc_id`.

    Words are split on ASCII whitespace and compared without normalization. Windows are matched against the input, not
    the deduplicated output. Replaces `text` with the remaining text, preserving its formatting, and adds:

    - `n_words`, `n_removed`, and the `removed` spans as word positions (end exclusive);
    - `longest_repeat`: the largest of `window`, 2 * `window`, 4 * `window`, ... for which the document shares a run of
      that many words with any other document, earlier or later; 0 if there is none.

    Null texts become empty strings. Duplicates within one text, or between rows with the same id, are not removed. Rows
    with a null id are excluded from matching. Empty input gives empty output. Other columns pass through unless they
    share a name with an output column.
    """
    if window < 2:
        raise ConfigError("a window has at least two words")
    repeats_df = _find_repeats(
        select_keyed_texts(docs).filter("doc_id IS NOT NULL"), window
    )
    defaults = {"removed": F.array().cast(SPANS_SCHEMA), "longest_repeat": F.lit(0)}
    annotated_df = join_results(docs, repeats_df).withColumns(
        {name: F.coalesce(name, value) for name, value in defaults.items()}
    )
    output_schema = "text string, n_words long, n_removed long"
    return arrays.with_arrow_columns(
        annotated_df,
        _remove_word_spans,
        output_schema,
        [text_or_empty(), F.col("removed")],
    )


def _find_repeats(texts: DataFrame, window: int) -> DataFrame:
    """Run levels until no candidates remain, materializing each level before releasing the previous one."""
    census = Census.sized_for(texts, FIRST_DOCUMENT_DTYPES)
    level_df = census.run(
        texts,
        partial(_minimizer_hashes, window),
        partial(_build_initial_candidates, window),
        LEVEL_SCHEMA,
    )
    length = window
    with releasing_shuffles(texts.sparkSession), ExitStack() as previous_stack:
        while True:
            with ExitStack() as current_stack:
                level_df = current_stack.enter_context(materialized(level_df))
                previous_stack.close()
                previous_stack.push(current_stack.pop_all())
            if level_df.filter("length(starts) > 0").isEmpty():
                return materialize(
                    level_df.filter("longest_repeat > 0").drop("starts", "hashes")
                )
            level_df = census.run(
                level_df,
                _candidate_hashes,
                partial(_double_candidates, length, window),
                LEVEL_SCHEMA,
            )
            length *= 2


def _compute_minimizers(
    words: Words, window: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the starts of all full windows, the bounds of runs that share a minimizer, and each run's minimizer."""
    half_window = (window + 1) // 2
    starts = np.flatnonzero(words.remaining >= window)
    min_hashes = sliding_reduce(
        words.windows(half_window), window - half_window + 1, np.minimum
    )[starts]
    run_bounds = arrays.run_bounds(min_hashes, words.owners[starts])
    return starts, run_bounds, min_hashes[run_bounds[:-1]]


def _rehash_minimizers(minimizers: np.ndarray) -> np.ndarray:
    """Rehash minimizers, which are biased toward small values, to distribute them evenly across buckets."""
    return combine(minimizers, np.zeros_like(minimizers))


def _deduplicate_per_document(
    block: pa.Table, hashes: np.ndarray, row_indices: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    doc_ids = block["doc_id"].to_numpy()[row_indices]
    _, first_occurrences = count_occurrences(hashes, doc_ids)
    return hashes[first_occurrences], doc_ids[first_occurrences]


def _minimizer_hashes(window: int, block: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    words = Words.of(block["text"], NON_WHITESPACE)
    starts, run_bounds, minimizers = _compute_minimizers(words, window)
    return _deduplicate_per_document(
        block, _rehash_minimizers(minimizers), words.owners[starts[run_bounds[:-1]]]
    )


def _build_initial_candidates(
    window: int, block: pa.Table, answer: LookupFn
) -> pa.Table:
    words = Words.of(block["text"], NON_WHITESPACE)
    starts, run_bounds, minimizers = _compute_minimizers(words, window)
    starts = starts[
        np.repeat(
            answer(_rehash_minimizers(minimizers))["count"] > 1, np.diff(run_bounds)
        )
    ]
    row_indices = words.owners[starts]
    empty = np.zeros(0, np.int64)
    results = {
        "removed": _windows_to_spans(empty, empty, window, len(block)),
        "longest_repeat": np.zeros(len(block), int),
    }
    return _build_level_table(
        block,
        results,
        row_indices,
        starts - words.bounds[row_indices],
        words.windows(window)[starts],
    )


def _candidates(block: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row index, word position and hash of each candidate in a level."""
    starts, bounds = arrays.flatten_bytes(block["starts"])
    return (
        arrays.bounds_to_row_indices(bounds // 4),
        starts.view(np.int32),
        arrays.flatten_bytes(block["hashes"])[0].view(np.uint64),
    )


def _candidate_hashes(block: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    row_indices, _, hashes = _candidates(block)
    return _deduplicate_per_document(block, hashes, row_indices)


def _double_candidates(
    length: int, window: int, block: pa.Table, answer: LookupFn
) -> pa.Table:
    """Record which `length`-word candidates are duplicates, and merge adjacent pairs into the next level's candidates."""
    row_indices, starts, hashes = _candidates(block)
    hash_stats = answer(hashes)
    results = {
        "removed": block["removed"],
        "longest_repeat": block["longest_repeat"].to_numpy().copy(),
    }
    if length == window:
        in_earlier_doc = hash_stats["first"] < block["doc_id"].to_numpy()[row_indices]
        results["removed"] = _windows_to_spans(
            row_indices[in_earlier_doc], starts[in_earlier_doc], window, len(block)
        )
    row_indices, starts, hashes = (
        values[hash_stats["count"] > 1] for values in (row_indices, starts, hashes)
    )
    results["longest_repeat"][row_indices] = length
    position_keys = (row_indices << 32) + starts
    next_indices = np.searchsorted(position_keys, position_keys + length).clip(
        max=len(position_keys) - 1
    )
    has_next = position_keys[next_indices] == position_keys + length
    return _build_level_table(
        block,
        results,
        row_indices[has_next],
        starts[has_next],
        combine(hashes[has_next], hashes[next_indices[has_next]]),
    )


def _build_level_table(
    block: pa.Table,
    results: dict,
    row_indices: np.ndarray,
    starts: np.ndarray,
    hashes: np.ndarray,
) -> pa.Table:
    """Build a level's table, keeping only rows with a confirmed repeat or a remaining candidate."""
    bounds = np.searchsorted(row_indices, np.arange(len(block) + 1))
    candidates = {
        "starts": arrays.to_binary_array(starts.astype(np.int32), bounds),
        "hashes": arrays.to_binary_array(hashes, bounds),
    }
    table = pa.table(
        {"doc_id": block["doc_id"], "text_hash": block["text_hash"]}
        | results
        | candidates
    )
    return table.filter((np.diff(bounds) > 0) | (results["longest_repeat"] > 0))


def _windows_to_spans(
    row_indices: np.ndarray, starts: np.ndarray, window: int, n_rows: int
) -> pa.Array:
    """Merge each row's overlapping and adjacent windows into word spans."""
    is_span_start = np.diff((row_indices << 32) + starts, prepend=-2 * window) > window
    run_bounds = arrays.run_bounds(np.cumsum(is_span_start))
    spans = pa.StructArray.from_arrays(
        [starts[run_bounds[:-1]], starts[run_bounds[1:] - 1] + window], ["start", "end"]
    )
    return arrays.group_into_lists(spans, row_indices[run_bounds[:-1]], n_rows)


def _remove_word_spans(texts: pa.Array, removed: pa.Array) -> dict:
    """Remove the given word spans from each text, along with their trailing whitespace."""
    (data, text_bounds), words = arrays.flatten_bytes(texts), Words.of(
        texts, NON_WHITESPACE
    )
    spans, span_bounds = arrays.flatten_lists(removed)
    row_indices = arrays.bounds_to_row_indices(span_bounds)
    start, end = (
        words.bounds[row_indices] + spans.field(name).to_numpy()
        for name in ("start", "end")
    )
    word_offsets = np.append(words.first_bytes, len(data))
    span_sizes = (
        np.minimum(word_offsets[end], text_bounds[row_indices + 1])
        - word_offsets[start]
    )
    cut_offsets = np.column_stack(
        [word_offsets[start], word_offsets[start] + span_sizes]
    ).ravel()
    run_lengths = np.diff(cut_offsets, prepend=0, append=len(data))
    retained_bytes = data[np.repeat(np.arange(len(run_lengths)) % 2 == 0, run_lengths)]
    return {
        "text": arrays.to_string_array(
            retained_bytes,
            text_bounds - arrays.lengths_to_bounds(span_sizes)[span_bounds],
        ),
        "n_words": words.counts,
        "n_removed": arrays.sums(end - start, span_bounds),
    }
