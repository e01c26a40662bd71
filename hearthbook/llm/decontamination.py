"""Detect benchmark contamination in documents with a prefix-filtered set join.

Each window of a benchmark item is a set of word shingles, and a document can contain the window only if it contains all
of them. With shingles ordered by ascending corpus frequency, the prefix needed for full containment is just the rarest
shingle, which is used as the join key between documents and windows. Its offset in the window determines the candidate
span, which must lie within the document and is then verified word by word.

Neither side of the join is broadcast. A fixed-size Bloom filter drops most non-matching shingles before the shuffle.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthbook.errors import ConfigError
from hearthbook.llm import arrays
from hearthbook.llm.columns import text_or_empty
from hearthbook.llm.joins import (
    select_keyed_texts,
    salted_join,
    checkpoint_and_free_shuffles,
    join_results,
)
from hearthbook.llm.spans import merge_spans
from hearthbook.llm.words import WORD_BYTES, Words

SHINGLE_WORDS = 4
BLOOM_FILTER_BITS = 2**25

WINDOWS_SCHEMA = "windows array<struct<words: array<string>, shingles: array<long>>>"
# A probe is a shingle occurrence at word `position`, with its surrounding words starting at `context_start`.
PROBES_SCHEMA = "n_words long, probes array<struct<shingle: long, position: int, context_start: int, context: array<string>>>"


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, window: int = 13, percent: int = 5
) -> DataFrame:
    """Find every occurrence of `window` consecutive words of a `benchmark` item (`item_id`, `text`) in the documents.

    Words are runs of ASCII letters, digits and characters from other scripts, with A-Z lowercased. An item shorter than
    `window` is a single window. Adds `n_words`, `hit_spans` (end-exclusive word positions), `n_hit` (the number of
    matched words), the sorted `item_ids`, and `contaminated`: whether matches cover at least `percent`% of the words.

    Texts that are null or have no words never match, on either side. Duplicate items count once. An item with a null id
    still matches but is omitted from `item_ids`. Each document row is evaluated on its own text, even if its id is
    duplicated or null. An empty benchmark produces no matches, and empty `docs` produces no rows. Other columns pass
    through unless an output column has the same name.
    """
    if window < 1:
        raise ConfigError("a window has at least one word")
    texts = select_keyed_texts(docs)
    windows = _build_benchmark_windows(benchmark, window)
    prefixes = checkpoint_and_free_shuffles(_select_rarest_shingles(windows, texts))
    extract_probes = partial(_extract_probes, _ShingleBloomFilter.of(prefixes), window)
    doc_probes = checkpoint_and_free_shuffles(
        arrays.with_arrow_columns(
            texts, extract_probes, PROBES_SCHEMA, [F.col("text")]
        ).drop("text")
    )
    word_counts = doc_probes.select("doc_id", "text_hash", "n_words")
    hits = word_counts.unionByName(
        _find_occurrences(doc_probes, prefixes), allowMissingColumns=True
    )
    hits_by_doc = hits.groupBy("doc_id", "text_hash").agg(
        F.max("n_words").alias("n_words"),
        F.collect_set("span").alias("hit_spans"),
        F.sort_array(F.collect_set("item_id")).alias("item_ids"),
    )
    n_hit = F.aggregate(
        "hit_spans",
        F.lit(0).cast("long"),
        lambda acc, span: acc + span["end"] - span["start"],
    )
    doc_stats = hits_by_doc.withColumn(
        "hit_spans", merge_spans(F.col("hit_spans"))
    ).withColumn("n_hit", n_hit)
    is_contaminated = F.expr(f"n_hit > 0 AND 100 * n_hit >= {percent} * n_words")
    return join_results(docs, doc_stats.withColumn("contaminated", is_contaminated))


def _tokenize_words(texts: pa.Array) -> Words:
    return Words.of(pc.ascii_lower(texts), WORD_BYTES)


def _slice_word_lists(
    words: Words, starts: np.ndarray, lengths: np.ndarray
) -> pa.Array:
    return arrays.lists(
        words.tokens.take(arrays.ranges(starts, lengths)),
        arrays.lengths_to_bounds(lengths),
    )


def _build_benchmark_windows(benchmark: DataFrame, window: int) -> DataFrame:
    """Return one row per item, window and shingle, with the shingle's `offset` in the window's `words`."""

    def extract_windows(texts: pa.Array) -> dict:
        words = _tokenize_words(texts)
        window_sizes = np.minimum(words.counts, window)[words.owners]
        shingle_widths = np.minimum(window_sizes, SHINGLE_WORDS)
        hashes = np.choose(
            shingle_widths - 1, [words.windows(i + 1) for i in range(SHINGLE_WORDS)]
        ).view(np.int64)
        starts = np.flatnonzero(words.remaining >= window_sizes)
        n_shingles = (window_sizes - shingle_widths + 1)[starts]
        shingles = arrays.lists(
            hashes[arrays.ranges(starts, n_shingles)],
            arrays.lengths_to_bounds(n_shingles),
        )
        window_structs = pa.StructArray.from_arrays(
            [_slice_word_lists(words, starts, window_sizes[starts]), shingles],
            ["words", "shingles"],
        )
        return {
            "windows": arrays.group_into_lists(
                window_structs, words.owners[starts], len(texts)
            )
        }

    items = arrays.with_arrow_columns(
        benchmark.select("item_id", "text"),
        extract_windows,
        WINDOWS_SCHEMA,
        [text_or_empty()],
    )
    windows = checkpoint_and_free_shuffles(items.select("item_id", F.inline("windows")))
    return windows.select(
        "item_id", "words", F.posexplode("shingles").alias("offset", "shingle")
    )


@dataclass(frozen=True)
class _ShingleBloomFilter:
    """Single-hash Bloom filter over a DataFrame's shingles. `widths` lists the distinct shingle lengths in words."""

    bits: np.ndarray
    widths: list[int]

    @classmethod
    def of(cls, shingles: DataFrame) -> Broadcast:
        """Build and broadcast the filter. Collects at most `BLOOM_FILTER_BITS` / 64 rows, regardless of input size."""
        slots = shingles.groupBy(
            F.expr(f"(shingle & {BLOOM_FILTER_BITS - 1}) DIV 64 AS slot")
        ).agg(
            F.expr("bit_or(shiftleft(1L, int(shingle & 63))) AS bits"),
            F.expr(
                f"bit_or(shiftleft(1, least(size(words), {SHINGLE_WORDS}))) AS widths"
            ),
        )
        slot_indices, slot_bits, width_masks = (
            column.to_numpy() for column in slots.toArrow().columns
        )
        bits = np.zeros(BLOOM_FILTER_BITS // 64, "<i8")
        bits[slot_indices] = slot_bits
        widths = [
            width
            for width in range(1, SHINGLE_WORDS + 1)
            if np.bitwise_or.reduce(width_masks) >> width & 1
        ]
        return shingles.sparkSession.sparkContext.broadcast(
            cls(bits.view(np.uint8), widths)
        )

    def passing(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Return the positions and hashes of the shingles that pass the filter, sorted by position."""
        positions = np.zeros(0, np.int64)
        hashes = np.zeros(0, np.int64)
        for width in self.widths:
            shingles = words.windows(width).view(np.int64)
            is_set = (
                self.bits[(shingles & BLOOM_FILTER_BITS - 1) >> 3] >> (shingles & 7) & 1
            )
            matches = np.flatnonzero(is_set & (words.remaining >= width))
            positions = np.append(positions, matches)
            hashes = np.append(hashes, shingles[matches])
        order = np.argsort(positions)
        return positions[order], hashes[order]


def _select_rarest_shingles(windows: DataFrame, texts: DataFrame) -> DataFrame:
    """Select the shingle with the lowest corpus frequency for each window."""
    bloom_filter = _ShingleBloomFilter.of(windows)

    def count_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in arrays.chunk_slices(batch["text"]):
                _, hashes = bloom_filter.value.passing(
                    _tokenize_words(batch["text"][chunk])
                )
                yield pa.record_batch(
                    list(np.unique(hashes, return_counts=True)),
                    ["shingle", "frequency"],
                )

    partial_counts = texts.select("text").mapInArrow(
        count_shingles, "shingle long, frequency long"
    )
    frequencies = partial_counts.groupBy("shingle").agg(
        F.sum("frequency").alias("frequency")
    )
    with_frequencies = salted_join(
        windows, frequencies, "shingle", ["item_id", "words"]
    ).fillna({"frequency": 0})
    rarest = with_frequencies.groupBy("item_id", "words").agg(
        F.min(F.struct("frequency", "shingle", "offset")).alias("first")
    )
    return rarest.select("item_id", "words", "first.shingle", "first.offset")


def _extract_probes(sieve: Broadcast, window: int, texts: pa.Array) -> dict:
    words = _tokenize_words(texts)
    positions, hashes = sieve.value.passing(words)
    doc_indices = words.owners[positions]
    doc_starts = words.bounds[doc_indices]
    context_starts = np.maximum(positions - max(window - SHINGLE_WORDS, 0), doc_starts)
    context = _slice_word_lists(
        words,
        context_starts,
        np.minimum(positions + window, words.bounds[doc_indices + 1]) - context_starts,
    )
    field_names = ["shingle", "position", "context_start", "context"]
    probes = pa.StructArray.from_arrays(
        [hashes, positions - doc_starts, context_starts - doc_starts, context],
        field_names,
    )
    return {
        "n_words": words.counts,
        "probes": arrays.group_into_lists(probes, doc_indices, len(texts)),
    }


def _find_occurrences(doc_probes: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Return one row per document, item and word `span` that exactly matches one of the item's windows."""
    probes = doc_probes.select("doc_id", "text_hash", "n_words", F.inline("probes"))
    candidates = salted_join(
        probes, prefixes, "shingle", ["doc_id", "position"], "inner"
    )
    start = F.col("position") - F.col("offset")
    size = F.size("words")
    in_bounds = (size <= F.col("n_words")) & start.between(0, F.col("n_words") - size)
    is_match = F.when(
        in_bounds,
        F.slice("context", start - F.col("context_start") + 1, size) == F.col("words"),
    )
    span = F.struct(start.alias("start"), (start + size).alias("end"))
    return candidates.filter(is_match).select(
        "doc_id", "text_hash", "n_words", "item_id", span.alias("span")
    )
