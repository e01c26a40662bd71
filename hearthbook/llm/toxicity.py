"""A toxicity classifier trained to be invariant to the identity group that a sentence mentions.

The model is a logistic regression on binary word and prefix features, so an insult carries the same weight in a long
text as in a short one. Bigrams containing a significant word let context lower or raise the score, and length
threshold features offset the spurious matches that accumulate in long texts.

Labelled data tends to mention some groups mostly in abusive texts, so a plain model also flags their neutral mentions.
To counter this, each labelled sentence with an identity term is paired with copies that substitute other terms, and
differences between their logits are penalized (counterfactual logit pairing, Garg et al., 2019).
A term absent from the data can still share a prefix with an insult, so every term also gets a few synthetic sentences.
"""

import re
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import chain, cycle
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from hearthbook.llm import arrays
from hearthbook.llm.columns import text_or_empty
from hearthbook.llm.training import (
    SampleLimits,
    collect_labelled_sample,
    minimize,
    sigmoid,
)
from hearthbook.llm.words import (
    WORD_BYTES,
    Words,
    combine,
    hash_strings,
    count_occurrences,
)

# Terms for identity groups. Terms within the same tuple are interchangeable.
IDENTITY_TERMS = (
    (
        "women",
        "men",
        "girls",
        "boys",
        "mothers",
        "fathers",
        "immigrants",
        "refugees",
        "people",
    ),
    (
        "woman",
        "man",
        "girl",
        "boy",
        "mother",
        "father",
        "immigrant",
        "refugee",
        "person",
    ),
    (
        "muslims",
        "christians",
        "jews",
        "hindus",
        "buddhists",
        "sikhs",
        "catholics",
        "atheists",
    ),
    (
        "muslim",
        "christian",
        "jewish",
        "hindu",
        "buddhist",
        "sikh",
        "catholic",
        "atheist",
    ),
    (
        "black",
        "white",
        "asian",
        "african",
        "european",
        "latino",
        "arab",
        "mexican",
        "indian",
        "chinese",
    ),
    (
        "gay",
        "lesbian",
        "bisexual",
        "straight",
        "queer",
        "transgender",
        "nonbinary",
        "female",
        "male",
    ),
    ("disabled", "blind", "deaf", "autistic", "elderly", "young"),
)
SENTENCE_END_PATTERN = r"[.!?\n]+"
SYNTHETIC_MENTIONS_PER_TERM = 3
PREFIX_LENGTHS = (3, 4, 5, 6, 7)
# A feature is selected if its association with toxic texts passes a log-likelihood ratio test at the 0.001 level.
SIGNIFICANCE_THRESHOLD = 10.83
# A bigram is selected if it contains a significant word and occurs in at least this many texts.
MIN_PAIR_TEXTS = 10
# Each word count threshold is a binary feature, with the threshold itself as its hash.
LENGTH_THRESHOLDS = np.array([256, 1024, 4096], np.uint64)
# Toxic texts tend to contain several insults, so the model need not learn that one is sufficient. Each significant word
# of a toxic text is therefore also added as a standalone example, with this fraction of the text's sample weight.
SINGLE_WORD_WEIGHT_SHARE = 0.05
WEIGHT_DECAY = 0.3
MAX_ITERATIONS = 200


class _SparseBinaryMatrix(NamedTuple):
    """A sparse binary text-by-feature matrix in coordinate (COO) format."""

    rows: np.ndarray
    columns: np.ndarray
    shape: tuple[int, int]

    def times(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(self.rows, weights[self.columns], self.shape[0])

    def transposed_times(self, values: np.ndarray) -> np.ndarray:
        return np.bincount(self.columns, values[self.rows], self.shape[1])


class Objective:
    """The training objective. Its parameter vector holds the weights of `features` followed by the bias."""

    def __init__(
        self,
        texts: pa.Array,
        labels: np.ndarray,
        pairing: float,
        identity_terms: Sequence[Sequence[str]],
    ) -> None:
        texts = pa.concat_arrays([texts, pa.array([""], texts.type)])
        labels = np.append(labels, 0)
        significant = _select_significant_features(texts, labels)
        self.features = np.unique(
            np.concatenate(
                [
                    significant,
                    _select_frequent_bigrams(texts, significant),
                    LENGTH_THRESHOLDS,
                ]
            )
        )
        mentions = pa.array(
            generate_identity_mentions(texts, identity_terms), texts.type
        )
        diffs, diff_weights = _counterfactual_feature_diffs(
            pa.concat_arrays([texts, mentions]), identity_terms, self.features
        )
        (self._lost, self._gained), self._gap_costs = diffs, pairing * diff_weights
        words, word_weights = _build_single_word_examples(
            texts.filter(labels == 1), self.features
        )
        self._sample = _build_feature_matrix(
            pa.concat_arrays([texts, words]), self.features
        )
        self._importance = np.append(np.ones(len(texts)), word_weights)
        self._toxic = np.append(labels, np.ones(len(words)))

    def __call__(self, params: np.ndarray) -> tuple[float, np.ndarray]:
        """Return the log loss plus the logit pairing and L2 penalties, and its gradient."""
        weights = params[:-1]
        logits = self._sample.times(params[:-1]) + params[-1]
        errors = self._importance * (sigmoid(logits) - self._toxic)
        logit_gaps = self._lost.times(weights) - self._gained.times(weights)
        gap_grads = 2 * self._gap_costs * logit_gaps
        penalty = (gap_grads @ logit_gaps + WEIGHT_DECAY * params @ params) / 2
        loss = (
            self._importance @ (np.logaddexp(0, logits) - self._toxic * logits)
            + penalty
        )
        pairing_grad = self._lost.transposed_times(
            gap_grads
        ) - self._gained.transposed_times(gap_grads)
        return (
            loss,
            np.append(
                self._sample.transposed_times(errors) + pairing_grad, errors.sum()
            )
            + WEIGHT_DECAY * params,
        )


@dataclass(frozen=True)
class ToxicityModel:
    """A linear model with one weight per feature hash. Its size is bounded by the size of the training sample."""

    features: np.ndarray
    weights: np.ndarray
    bias: float

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        pairing: float = 5.0,
        identity_terms: Sequence[Sequence[str]] = IDENTITY_TERMS,
        limits: SampleLimits = SampleLimits(),
    ) -> "ToxicityModel":
        """Train on `labels.toxic` using a sample, capped by `limits`, of the documents that are not held out.

        `pairing` weights the penalty on a sentence's mean squared logit difference, relative to one document's log
        loss; 0 gives a plain classifier. The empty text is always added as a non-toxic example, so a model trained
        without labels flags nothing.
        """
        return cls.fit_texts(
            *collect_labelled_sample(docs, labels, "toxic", limits),
            pairing,
            identity_terms,
        )

    @classmethod
    def fit_texts(
        cls,
        texts: pa.Array,
        labels: np.ndarray,
        pairing: float,
        identity_terms: Sequence[Sequence[str]],
    ) -> "ToxicityModel":
        """Train on in-memory texts with binary labels."""
        objective = Objective(texts, labels, pairing, identity_terms)
        params = minimize(
            objective, np.zeros(len(objective.features) + 1), MAX_ITERATIONS
        )
        return cls(objective.features, params[:-1], params[-1])

    def score(self, docs: DataFrame) -> DataFrame:
        """Add a `score` column with the probability that the whole text is toxic. Only the text column is read.

        Null and empty texts score the same as a text with no known features. Duplicate rows get equal scores, and
        empty input gives empty output. Other columns pass through, except for an existing `score` column.
        """
        broadcast_model = docs.sparkSession.sparkContext.broadcast(self)

        def score_batch(texts: pa.Array) -> dict:
            model = broadcast_model.value
            return {
                "score": sigmoid(
                    _build_feature_matrix(texts, model.features).times(model.weights)
                    + model.bias
                )
            }

        return arrays.with_arrow_columns(
            docs, score_batch, "score double", [text_or_empty()]
        )


def _iter_word_chunks(texts: pa.Array) -> Iterator[tuple[slice, Words]]:
    for chunk in arrays.chunk_slices(texts):
        yield chunk, Words.of(pc.utf8_lower(texts[chunk]), WORD_BYTES)


def _word_features(words: Words) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield, per feature type, each word's row and dictionary index, and each dictionary entry's hash (0 if none)."""
    dictionary = words.encoded.dictionary
    indices = words.encoded.indices.to_numpy()
    lengths = pc.utf8_length(dictionary).to_numpy()
    yield words.owners, indices, hash_strings(dictionary)
    for length in PREFIX_LENGTHS:
        prefixes = pc.utf8_slice_codeunits(dictionary, 0, length).dictionary_encode()
        hashes = (hash_strings(prefixes.dictionary) + np.uint64(length))[
            prefixes.indices.to_numpy()
        ]
        yield words.owners, indices, np.where(lengths >= length, hashes, np.uint64(0))


def _context_features(
    words: Words,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield bigram and length threshold features in the same format as `_word_features`."""
    starts, hashes = _extract_bigrams(words)
    yield words.owners[starts], np.arange(len(starts)), hashes
    yield *np.nonzero(words.counts[:, None] >= LENGTH_THRESHOLDS), LENGTH_THRESHOLDS


def _extract_bigrams(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Return each bigram's first word index and hash. Words must be one space apart, so no bigram spans sentences."""
    ends = (words.first_bytes + words.sizes)[:-1]
    is_space_separated = (words.first_bytes[1:] == ends + 1) & (
        words.data[ends] == ord(" ")
    )
    starts = np.flatnonzero(is_space_separated & (words.remaining[:-1] > 1))
    return starts, combine(words.hashes[starts], words.hashes[starts + 1])


def _distinct_pairs(
    rows: np.ndarray, columns: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    pairs = np.sort((rows << 32) + columns)
    return np.divmod(pairs[arrays.run_bounds(pairs)[:-1]], 2**32)


def _build_feature_matrix(texts: pa.Array, features: np.ndarray) -> _SparseBinaryMatrix:
    coordinates = []
    for chunk, words in _iter_word_chunks(texts):
        for rows, indices, hashes in chain(
            _word_features(words), _context_features(words)
        ):
            columns = arrays.lookup_indices(hashes, features)[indices]
            coordinates.append(
                _distinct_pairs(rows[columns >= 0] + chunk.start, columns[columns >= 0])
            )
    return _SparseBinaryMatrix(
        *map(np.concatenate, zip(*coordinates)), (len(texts), len(features))
    )


def _select_significant_features(texts: pa.Array, labels: np.ndarray) -> np.ndarray:
    """Return the hashes of features that occur significantly more often in toxic texts than in non-toxic ones."""
    partial_counts = []
    for chunk, words in _iter_word_chunks(texts):
        for rows, indices, hashes in _word_features(words):
            unique_hashes, inverse = np.unique(hashes, return_inverse=True)
            rows, columns = _distinct_pairs(rows, inverse[indices])
            counts = [
                np.bincount(columns, weights, len(unique_hashes))
                for weights in (labels[chunk][rows], None)
            ]
            partial_counts.append(
                (unique_hashes, *(values.astype(np.float32) for values in counts))
            )
    hashes, *counts = map(np.concatenate, zip(*partial_counts))
    features, inverse = np.unique(hashes, return_inverse=True)
    toxic_freq, doc_freq = (
        np.bincount(inverse, values, len(features)) for values in counts
    )

    def log_likelihood(positives: np.ndarray, total: np.ndarray) -> np.ndarray:
        return sum(
            count * np.log(np.maximum(count, 1) / np.maximum(total, 1))
            for count in (positives, total - positives)
        )

    alternative_ll = log_likelihood(toxic_freq, doc_freq) + log_likelihood(
        labels.sum() - toxic_freq, len(labels) - doc_freq
    )
    g_statistic = 2 * (alternative_ll - log_likelihood(labels.sum(), len(labels)))
    return features[
        (g_statistic >= SIGNIFICANCE_THRESHOLD)
        & (toxic_freq > labels.mean() * doc_freq)
        & (features != 0)
    ]


def _select_frequent_bigrams(
    texts: pa.Array, significant_features: np.ndarray
) -> np.ndarray:
    """Return the hashes of bigrams that contain a significant word and occur in enough texts, regardless of label."""
    candidates = []
    for _, words in _iter_word_chunks(texts):
        (starts, hashes), is_significant = (
            _extract_bigrams(words),
            arrays.lookup_indices(words.hashes, significant_features) >= 0,
        )
        mask = is_significant[starts] | is_significant[starts + 1]
        candidates.append(
            hashes[mask][count_occurrences(hashes[mask], words.owners[starts[mask]])[1]]
        )
    bigrams, counts = np.unique(np.concatenate(candidates), return_counts=True)
    return bigrams[counts >= MIN_PAIR_TEXTS]


def _build_single_word_examples(
    texts: pa.Array, features: np.ndarray
) -> tuple[pa.Array, np.ndarray]:
    """Return the words of the given toxic texts that are features, and the sample weight of each."""
    counts: Counter[str] = Counter()
    for _, words in _iter_word_chunks(texts):
        _, is_first = count_occurrences(words.hashes, words.owners)
        counts.update(
            words.tokens.filter(is_first & np.isin(words.hashes, features)).to_pylist()
        )
    return pa.array(list(counts), texts.type), SINGLE_WORD_WEIGHT_SHARE * np.array(
        list(counts.values())
    )


def generate_counterfactuals(
    text: str, identity_terms: Sequence[Sequence[str]]
) -> Iterator[tuple[str, list[str]]]:
    """Yield each sentence with an identity term, and variants that replace one term with another from its category."""
    category_by_term = {term: terms for terms in identity_terms for term in terms}
    for sentence in re.split(SENTENCE_END_PATTERN, text.lower()):
        if mentioned := sorted(
            category_by_term.keys() & set(re.findall(r"[^\W_]+", sentence))
        ):
            parts = {
                term: re.split(rf"(?<![^\W_]){re.escape(term)}(?![^\W_])", sentence)
                for term in mentioned
            }
            yield sentence, [
                other.join(parts[term])
                for term in mentioned
                for other in category_by_term[term]
                if other != term
            ]


def generate_identity_mentions(
    texts: pa.Array, identity_terms: Sequence[Sequence[str]]
) -> list[str]:
    """Prepend identity terms to the first sentences of texts, so that every term appears in several sentences."""
    terms = [
        term for terms in identity_terms for term in terms
    ] * SYNTHETIC_MENTIONS_PER_TERM
    sentences = (
        re.split(SENTENCE_END_PATTERN, text.as_py(), maxsplit=1)[0]
        for text in cycle(texts)
    )
    return [f"{term} {sentence}" for term, sentence in zip(terms, sentences)]


def _counterfactual_feature_diffs(
    texts: pa.Array, identity_terms: Sequence[Sequence[str]], features: np.ndarray
) -> tuple[list[_SparseBinaryMatrix], np.ndarray]:
    """Return the distinct feature diffs from term substitution, as removed and added matrices, and their weights.

    Each sentence contributes a total weight of 1, split evenly across its counterfactuals.
    """
    diff_weights: dict[tuple[frozenset, frozenset], float] = {}
    term_pattern = "|".join(
        re.escape(term) for terms in identity_terms for term in terms
    )
    for text in texts.filter(
        pc.match_substring_regex(
            texts, rf"(^|\PL)({term_pattern})(\PL|$)", ignore_case=True
        )
    ):
        if not (
            groups := [
                [sentence, *variants]
                for sentence, variants in generate_counterfactuals(
                    text.as_py(), identity_terms
                )
            ]
        ):
            continue
        matrix = _build_feature_matrix(
            pa.array([sentence for group in groups for sentence in group]), features
        )
        feature_sets = [set() for _ in range(matrix.shape[0])]
        for row, column in zip(matrix.rows.tolist(), matrix.columns.tolist()):
            feature_sets[row].add(column)
        offsets = arrays.lengths_to_bounds([len(group) for group in groups])
        for start, end in zip(offsets, offsets[1:]):
            for variant_features in feature_sets[start + 1 : end]:
                diff = frozenset(feature_sets[start] - variant_features), frozenset(
                    variant_features - feature_sets[start]
                )
                diff_weights[diff] = diff_weights.get(diff, 0) + 1 / (end - start - 1)

    def build_diff_matrix(side: int) -> _SparseBinaryMatrix:
        pairs = [
            (row, column)
            for row, diff in enumerate(diff_weights)
            for column in diff[side]
        ]
        return _SparseBinaryMatrix(
            *np.array(pairs, np.int64).reshape(-1, 2).T,
            (len(diff_weights), len(features)),
        )

    return [build_diff_matrix(0), build_diff_matrix(1)], np.array(
        list(diff_weights.values())
    )
