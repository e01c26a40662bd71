"""Text quality filters based on tokenizer fertility, using public tokenizers and per-language baselines.

Three metrics detect low-quality text. Low *characters per token* indicates gibberish, symbols or all caps. A high *byte
fallback* ratio (tokens that are bytes rather than characters) indicates broken encodings. Low *token entropy* indicates
repetition. Typical values vary by language, so thresholds are relative to the corpus medians for each language and
script. Low-quality text can be common enough to skew those medians, so each script also has fixed hard limits.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthbook.functions.columns import array_literal
from hearthbook.llm import arrays
from hearthbook.llm.columns import text_or_empty
from hearthbook.llm.joins import salted_join, checkpoint_and_free_shuffles
from hearthbook.llm.vocabularies import (
    MULTILINGUAL_RANKS,
    PIECE_MODEL,
    Vocabulary,
    get_tokenizer_path,
)
from hearthbook.llm.words import NON_WHITESPACE, Words, hash_strings, count_occurrences

# Inclusive code point ranges for the letters of common scripts, in ascending order.
SCRIPT_RANGES = (
    ("Latin", 0x41, 0x5A),
    ("Latin", 0x61, 0x7A),
    ("Latin", 0xC0, 0x24F),
    ("Greek", 0x370, 0x3FF),
    ("Cyrillic", 0x400, 0x52F),
    ("Hebrew", 0x590, 0x5FF),
    ("Arabic", 0x600, 0x6FF),
    ("Indic", 0x900, 0xDFF),
    ("Thai", 0xE00, 0xE7F),
    ("Kana", 0x3040, 0x30FF),
    ("Han", 0x3400, 0x9FFF),
    ("Hangul", 0xAC00, 0xD7AF),
)
NO_LETTERS = "None"
SCRIPTS = (NO_LETTERS, "Other", *dict.fromkeys(name for name, _, _ in SCRIPT_RANGES))
SYMBOL_PATTERN = r"[#*$%&|<>]"
REPEAT_NGRAM_SIZE = 5
# Entropy is normalized by the maximum for the text's token count, capped here because prose plateaus around this length.
ENTROPY_TOKENS = 256

FERTILITY_METRICS = ("chars_per_token", "fallback_share", "entropy_share")
METRICS_SCHEMA = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, script string, "
    f"fertility array<struct<{', '.join(f'{name}: double' for name in FERTILITY_METRICS)}>>"
)


class HardLimits(NamedTuple):
    """Absolute limits that all normal prose satisfies. The defaults hold even for scripts tokenized entirely as bytes."""

    least_chars: float = 0.25
    most_fallback: float = 1.0
    most_chars: float = 8.0
    least_entropy: float = 0.3


_HARD_LIMITS_SCHEMA = (
    f"struct<{', '.join(f'{name}: double' for name in HardLimits._fields)}>"
)
# Minimum characters per token and maximum byte fallback ratio for scripts that general-purpose vocabularies of 30,000
# to 50,000 tokens cover with subwords, or at least with single characters.
HARD_LIMITS_BY_SCRIPT = {
    **dict.fromkeys(("Latin", "Cyrillic"), HardLimits(1.0, 0.35)),
    **dict.fromkeys(("Greek", "Hebrew", "Arabic"), HardLimits(0.6, 0.5)),
    **dict.fromkeys(("Thai", "Kana", "Han", "Hangul"), HardLimits(0.35, 0.9)),
}


@dataclass(frozen=True)
class FertilityThresholds:
    """Allowed deviation from the peer group medians, and per-script hard limits (`outer`), applied to every vocabulary.

    A peer group is all texts with the same language and script. Its medians are shrunk toward the script-wide medians,
    weighted as `script_peers` extra samples, so a language with few texts has little effect on its own baseline. Short
    texts have higher variance, so for n words the thresholds around the medians are widened by `slack` / sqrt(n).
    """

    chars_per_token: tuple[float, float] = (0.8, 2.0)  # As multiples of the median.
    extra_fallback_share: float = 0.1
    entropy_share: float = 0.9  # As a multiple of the median.
    slack: float = 0.5
    script_peers: int = 10
    outer: Mapping[str, HardLimits] = field(
        default_factory=lambda: HARD_LIMITS_BY_SCRIPT
    )


def evaluate_fertility(
    docs: DataFrame,
    vocabularies: Sequence[str | Path] = (),
    bands: FertilityThresholds = FertilityThresholds(),
) -> DataFrame:
    """Compute quality metrics and a `kept` flag per text. Returns `doc_id`, `lang` and these columns, without the text:

    - `n_words` (split on ASCII whitespace), their total `word_chars`, and `n_symbols` (matches of `SYMBOL_PATTERN`);
    - `n_dup_lines`: non-blank lines that duplicate an earlier line;
    - `n_repeat_words`: words covered by a 5-gram that occurs more than once in the text;
    - `base_failed`: fewer than 10 words, or over 20% repeated. These texts are rejected and excluded from the medians;
    - `script`: the dominant script, or `NO_LETTERS` if words without letters dominate, which always rejects the text;
    - `fertility`: the metrics for each of `vocabularies`, which defaults to two of the tokenizers in TOKENIZER_DIR;
    - `outside`: the metrics that violate the thresholds in `bands`;
    - `kept`: whether the text passes all checks.

    Null text is treated as empty and fails the base check. A null or missing `lang` is treated as a separate language.
    Every row is evaluated and counted, even with a null or duplicate id. Empty input yields empty output, and other
    columns are ignored.
    """
    paths = vocabularies or [
        get_tokenizer_path(PIECE_MODEL),
        get_tokenizer_path(MULTILINGUAL_RANKS),
    ]
    broadcast_vocabs = docs.sparkSession.sparkContext.broadcast(
        [Vocabulary.read(path) for path in paths]
    )
    lang = F.col("lang") if "lang" in docs.columns else F.lit(None)
    texts = docs.select("doc_id", lang.cast("string").alias("lang"), "text")
    metrics_df = arrays.with_arrow_columns(
        texts,
        partial(_compute_text_metrics, broadcast_vocabs),
        METRICS_SCHEMA,
        [text_or_empty()],
    ).drop("text")
    metrics_df = checkpoint_and_free_shuffles(
        metrics_df.withColumn(
            "base_failed", F.expr("n_words < 10 OR 100 * n_repeat_words > 20 * n_words")
        )
    )
    keyed_df = metrics_df.withColumn("peers", F.struct("lang", "script"))
    joined_df = salted_join(
        keyed_df,
        _compute_peer_medians(keyed_df, len(paths), bands.script_peers),
        "peers",
        ["doc_id"],
    )
    limits = array_literal(
        [bands.outer.get(script, HardLimits())._asdict() for script in SCRIPTS],
        _HARD_LIMITS_SCHEMA,
    )
    joined_df = joined_df.withColumn(
        "outer",
        limits[F.array_position(array_literal(SCRIPTS, "string"), F.col("script")) - 1],
    )
    violations = F.array_distinct(
        F.flatten(
            F.zip_with("fertility", "medians", partial(_threshold_violations, bands))
        )
    )
    flagged_df = joined_df.withColumn(
        "outside", F.coalesce(violations, F.array())
    ).drop("peers", "medians", "outer")
    return flagged_df.withColumn(
        "kept", F.expr("NOT base_failed AND size(outside) = 0")
    )


def _compute_peer_medians(
    metrics_df: DataFrame, n_vocabularies: int, script_peers: int
) -> DataFrame:
    """Compute `medians` per `peers` group. Metrics are rounded to limit the distinct values each median must track."""

    def median_metrics(vocab_index: int) -> Column:
        return F.struct(
            *[
                F.median(F.round(F.col("fertility")[vocab_index][name], 2)).alias(name)
                for name in FERTILITY_METRICS
            ]
        )

    def blend_medians(own: Column, script_medians: Column) -> Column:
        weight = F.col("count") / (F.col("count") + script_peers)
        return F.struct(
            *[
                (weight * own[name] + (1 - weight) * script_medians[name]).alias(name)
                for name in FERTILITY_METRICS
            ]
        )

    valid_df = metrics_df.filter("NOT base_failed")
    medians = F.array(*map(median_metrics, range(n_vocabularies)))
    peer_medians_df = valid_df.groupBy("peers", "script").agg(
        medians.alias("own"), F.count("*").alias("count")
    )
    script_medians_df = valid_df.groupBy("script").agg(medians.alias("wider"))
    return peer_medians_df.join(script_medians_df, "script").select(
        "peers", F.zip_with("own", "wider", blend_medians).alias("medians")
    )


def _threshold_violations(
    bands: FertilityThresholds, own: Column, median: Column
) -> Column:
    slack = bands.slack / F.sqrt(F.greatest("n_words", F.lit(1)))
    hard_limits = F.col("outer")
    min_ratio, max_ratio = bands.chars_per_token
    min_chars = F.greatest(
        (min_ratio - slack) * median["chars_per_token"], hard_limits["least_chars"]
    )
    max_chars = F.least(
        (max_ratio + slack) * median["chars_per_token"], hard_limits["most_chars"]
    )
    max_fallback = F.least(
        median["fallback_share"] + bands.extra_fallback_share + slack,
        hard_limits["most_fallback"],
    )
    min_entropy = F.greatest(
        (bands.entropy_share - slack) * median["entropy_share"],
        hard_limits["least_entropy"],
    )
    violations = {
        "script": F.col("script") == NO_LETTERS,
        "chars_per_token": ~own["chars_per_token"].between(min_chars, max_chars),
        "fallback_share": own["fallback_share"] > max_fallback,
        "entropy_share": own["entropy_share"] < min_entropy,
    }
    return F.array_compact(
        F.array(*[F.when(condition, name) for name, condition in violations.items()])
    )


def _compute_text_metrics(vocabularies: Broadcast, texts: pa.Array) -> dict:
    words = Words.of(texts, NON_WHITESPACE)
    word_lengths = pc.utf8_length(words.tokens).to_numpy()
    word_chars = arrays.sums(word_lengths, words.bounds)
    values = np.stack(
        [
            _compute_fertility(vocabulary, words, word_chars)
            for vocabulary in vocabularies.value
        ],
        axis=-1,
    )
    fertility = pa.StructArray.from_arrays(
        list(values.reshape(len(FERTILITY_METRICS), -1)), FERTILITY_METRICS
    )
    return {
        "n_words": words.counts,
        "word_chars": word_chars,
        "n_symbols": pc.count_substring_regex(texts, SYMBOL_PATTERN),
        "n_dup_lines": _count_duplicate_lines(texts),
        "n_repeat_words": _count_repeated_words(words),
        "script": _detect_scripts(words, word_lengths),
        "fertility": arrays.lists(
            fertility, np.arange(len(texts) + 1) * len(vocabularies.value)
        ),
    }


def _compute_fertility(
    vocabulary: Vocabulary, words: Words, word_chars: np.ndarray
) -> list[np.ndarray]:
    """Compute the `FERTILITY_METRICS` for each text. All metrics are 0 for a text without words."""
    token_cache, is_fallback = vocabulary.tokenizer
    token_ids, word_bounds = token_cache.ids(words.encoded)
    bounds = word_bounds[words.bounds]
    n_tokens = np.diff(bounds).clip(1)
    row_token_keys = np.sort((arrays.bounds_to_row_indices(bounds) << 32) + token_ids)
    run_bounds = arrays.run_bounds(row_token_keys)
    row_indices = row_token_keys[run_bounds[:-1]] >> 32
    token_probs = np.diff(run_bounds) / n_tokens[row_indices]
    entropy = np.bincount(
        row_indices, -token_probs * np.log2(token_probs), len(n_tokens)
    )
    n_fallbacks = arrays.sums(is_fallback[token_ids], bounds)
    return [
        word_chars / n_tokens,
        n_fallbacks / n_tokens,
        entropy / np.log2(n_tokens.clip(2, ENTROPY_TOKENS)),
    ]


def _count_duplicate_lines(texts: pa.Array) -> np.ndarray:
    lines, bounds = arrays.flatten_lists(pc.split_pattern(texts, "\n"))
    _, is_first = count_occurrences(
        hash_strings(lines), arrays.bounds_to_row_indices(bounds)
    )
    has_word = pc.binary_length(pc.ascii_ltrim_whitespace(lines)).to_numpy() > 0
    return arrays.sums(has_word & ~is_first, bounds)


def _count_repeated_words(words: Words) -> np.ndarray:
    is_repeated = words.remaining >= REPEAT_NGRAM_SIZE
    counts, _ = count_occurrences(
        words.windows(REPEAT_NGRAM_SIZE)[is_repeated], words.owners[is_repeated]
    )
    is_repeated[is_repeated] = counts > 1
    return arrays.sums(
        arrays.window_coverage_mask(is_repeated, REPEAT_NGRAM_SIZE), words.bounds
    )


def _detect_scripts(words: Words, word_lengths: np.ndarray) -> pa.Array:
    """Return each text's dominant script, classifying words by their first letter and weighting them by length."""
    names, range_starts, range_ends = zip(*SCRIPT_RANGES)
    script_ids = np.array([*map(SCRIPTS.index, names)])

    def classify_first_char(texts: pa.Array) -> np.ndarray:
        first_chars = arrays.flatten_bytes(pc.utf8_slice_codeunits(texts, 0, 1))[
            0
        ].tobytes()
        code_points = np.frombuffer(first_chars.decode().encode("utf-32-le"), "<u4")
        range_indices = np.searchsorted(range_starts, code_points, side="right") - 1
        return np.where(
            (range_indices >= 0) & (code_points <= np.array(range_ends)[range_indices]),
            script_ids[range_indices],
            SCRIPTS.index("Other"),
        )

    def classify_words(distinct_words: pa.Array) -> np.ndarray:
        scripts = classify_first_char(distinct_words)
        unresolved = np.flatnonzero(scripts == SCRIPTS.index("Other"))
        letters = pc.extract_regex(distinct_words.take(unresolved), r"(?P<letter>\pL)")
        scripts[unresolved] = SCRIPTS.index(NO_LETTERS)
        scripts[unresolved[np.asarray(letters.is_valid())]] = classify_first_char(
            letters.drop_null().field("letter")
        )
        return scripts

    row_script_keys = words.owners * len(SCRIPTS) + words.per_word(classify_words)
    chars_per_script = np.bincount(
        row_script_keys, word_lengths, len(words.counts) * len(SCRIPTS)
    )
    return pa.array(SCRIPTS).take(
        chars_per_script.reshape(-1, len(SCRIPTS)).argmax(axis=1)
    )
