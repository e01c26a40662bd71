"""Document quality scoring with a linear-chain conditional random field (CRF) that labels each line good or bad.

Each line is represented by character and word features of the line itself and its two neighbours. The CRF adds a
transition weight for each pair of adjacent labels. The forward-backward algorithm gives each line's probability of being
good, and the document score is the mean of these probabilities, weighted by line length.

Only document-level labels are available. If every line inherited its document's label, the training data would have no
label transitions, and a junk line surrounded by good lines would pass. The CRF is therefore trained in two stages. The
first finds lines of bad documents that are bad in isolation, and the second trains with those lines inserted into half
of the good documents.
"""

import random
from collections.abc import Sequence
from dataclasses import dataclass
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
    NON_WHITESPACE,
    Words,
    byte_class,
    hash_strings,
    count_occurrences,
    translate_bytes,
)

# Byte classes whose fraction of a line is a feature: uppercase, digits, punctuation, "!" and "?", and other symbols.
BYTE_CLASSES = tuple(
    map(
        byte_class,
        (
            rb"[A-Z]",
            rb"[0-9]",
            rb"[.,;:'\"()-]",
            rb"[!?]",
            rb"[#$%&*+/<=>@[\\\]^_`{|}~]",
        ),
    )
)
SENTENCE_END = byte_class(rb"[.!?\"']")
N_FEATURES = len(BYTE_CLASSES) + 9

WEIGHT_DECAY = 0.1
FIRST_STEPS, STEPS = 30, 80
# The driver has less spare memory than an executor, so it extracts training features in chunks of this many bytes.
FIT_CHUNK_SIZE = 2**18
# The number of junk lines inserted into a good text is sampled uniformly from these values.
SPLICED_LINE_COUNTS = (0, 0, 0, 1, 1, 2)
# Log odds assigned to every line of an empty or whitespace-only text.
BLANK_LINE_LOG_ODDS = -30.0


class _Lines(NamedTuple):
    """Line-level data for a batch of texts. Every text has at least one line, which may be empty."""

    features: np.ndarray
    lengths: np.ndarray
    counts: np.ndarray
    blank: np.ndarray  # Whether the text containing the line is entirely whitespace.

    @classmethod
    def of(cls, texts: pa.Array) -> "_Lines":
        lines, bounds = arrays.flatten_lists(pc.split_pattern(texts, "\n"))
        row_indices = arrays.bounds_to_row_indices(bounds)
        is_blank = np.asarray(pc.equal(pc.ascii_ltrim_whitespace(texts), ""))
        return cls(
            _extract_line_features(lines, row_indices),
            pc.utf8_length(lines).to_numpy(),
            np.diff(bounds),
            is_blank[row_indices],
        )

    @classmethod
    def of_many(cls, texts: pa.Array) -> "_Lines":
        return cls.joined(
            [
                cls.of(texts[chunk])
                for chunk in arrays.chunk_slices(texts, FIT_CHUNK_SIZE)
            ]
        )

    @classmethod
    def joined(cls, batches: Sequence["_Lines"]) -> "_Lines":
        return cls(*map(np.concatenate, zip(*batches)))

    def places(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the number of lines before and after each line within its text."""
        n_before = arrays.ranges(np.zeros_like(self.counts), self.counts)
        return n_before, np.repeat(self.counts, self.counts) - n_before - 1


def _extract_line_features(lines: pa.Array, row_indices: np.ndarray) -> np.ndarray:
    """Return `N_FEATURES` roughly unit-scale features per line. `row_indices` maps each line to its source text."""
    (data, bounds), words = arrays.flatten_bytes(lines), Words.of(lines, NON_WHITESPACE)
    line_sizes = np.diff(bounds)
    word_sizes = words.sizes

    def byte_fraction(class_table: bytes) -> np.ndarray:
        return np.diff(
            np.searchsorted(
                np.flatnonzero(translate_bytes(data, class_table).view(bool)), bounds
            )
        ) / line_sizes.clip(1)

    def mean_over_words(values: np.ndarray) -> np.ndarray:
        return arrays.sums(values, words.bounds) / words.counts.clip(1)

    _, is_new_trigram = count_occurrences(words.windows(3), row_indices[words.owners])
    _, is_new_line = count_occurrences(hash_strings(lines), row_indices)
    features = [
        *(2 * np.sqrt(byte_fraction(class_table)) for class_table in BYTE_CLASSES),
        np.log1p(line_sizes) / 4,
        line_sizes == 0,
        translate_bytes(np.append(data, np.uint8(0))[bounds[1:] - 1], SENTENCE_END)
        * (line_sizes > 0),
        ~is_new_line & (line_sizes > 0),
        np.log1p(mean_over_words(word_sizes)),
        2 * mean_over_words(word_sizes <= 3),
        2 * mean_over_words(word_sizes == 1),
        2
        * mean_over_words(
            (words.hashes == np.roll(words.hashes, -1)) & (words.remaining > 1)
        ),
        2 * mean_over_words(~is_new_trigram & (words.remaining > 2)),
    ]
    return np.column_stack(features)


@dataclass(frozen=True)
class LineQualityModel:
    """CRF parameters. Labels are 0 for bad and 1 for good, and positive line weights favour the good label."""

    line_weights: (
        np.ndarray
    )  # One column each for the features of the previous, current and next line.
    transitions: np.ndarray
    bias: float

    @classmethod
    def fit(
        cls, docs: DataFrame, labels: DataFrame, limits: SampleLimits = SampleLimits()
    ) -> "LineQualityModel":
        """Maximize the likelihood of `labels.quality` on a sample of non-holdout documents, capped by `limits`.

        If there are no labels, all weights are 0 and every non-blank text scores 0.5.
        """
        model = cls.fit_texts(*collect_labelled_sample(docs, labels, "quality", limits))
        # Arrow would otherwise hold on to the sample's memory for the lifetime of the driver.
        pa.default_memory_pool().release_unused()
        return model

    @classmethod
    def fit_texts(cls, texts: pa.Array, doc_labels: np.ndarray) -> "LineQualityModel":
        """Fit on in-memory texts, each labelled 0 (bad) or 1 (good)."""
        junk_lines = cls._junk_lines(texts, doc_labels)
        batches = []
        label_batches = []
        for chunk in arrays.chunk_slices(texts, FIT_CHUNK_SIZE):
            augmented_texts, line_labels = splice_junk_lines(
                texts[chunk], doc_labels[chunk], junk_lines, seed=int(chunk.start)
            )
            batches.append(_Lines.of(augmented_texts))
            label_batches.append(line_labels)
        return cls._fitted(_Lines.joined(batches), np.concatenate(label_batches), STEPS)

    @classmethod
    def _junk_lines(cls, texts: pa.Array, doc_labels: np.ndarray) -> pa.Array:
        """Return the lines of bad texts that a CRF trained on document labels classifies as bad in isolation."""
        lines = _Lines.of_many(texts)
        initial_model = cls._fitted(
            lines, np.repeat(doc_labels, lines.counts).astype(int), FIRST_STEPS
        )
        candidates = (
            pc.split_pattern(texts.filter(doc_labels == 0), "\n").flatten().unique()
        )
        isolated_lines = _Lines.of_many(candidates)
        return candidates.filter(
            (initial_model._messages(isolated_lines)[0] < 0) & ~isolated_lines.blank
        )

    @classmethod
    def _fitted(
        cls, lines: _Lines, line_labels: np.ndarray, steps: int
    ) -> "LineQualityModel":
        def loss(params: np.ndarray) -> tuple[float, np.ndarray]:
            nll, gradient = cls._at(params)._negative_log_likelihood(lines, line_labels)
            return (
                nll + WEIGHT_DECAY * params @ params / 2,
                gradient + WEIGHT_DECAY * params,
            )

        return cls._at(minimize(loss, np.zeros(3 * N_FEATURES + 5), steps))

    def score(self, docs: DataFrame) -> DataFrame:
        """Add `line_scores`, each line's probability of being good, and their length-weighted mean `score`.

        Only the text column is read. Lines are split on newlines and weighted by character count plus one. Null, empty
        or blank texts always score as bad, regardless of training. Duplicate rows get identical scores, and empty input
        yields empty output. Other columns pass through unless an output column has the same name.
        """

        def score_batch(texts: pa.Array) -> dict:
            lines = _Lines.of(texts)
            bounds = arrays.lengths_to_bounds(lines.counts)
            weights = lines.lengths + 1
            unary, forward, backward = self._messages(lines)
            line_scores = sigmoid(forward + backward - unary)
            score = np.add.reduceat(line_scores * weights, bounds[:-1]) / arrays.sums(
                weights, bounds
            )
            return {
                "score": score.clip(0, 1),
                "line_scores": arrays.lists(line_scores, bounds),
            }

        return arrays.with_arrow_columns(
            docs,
            score_batch,
            "score double, line_scores array<double>",
            [text_or_empty()],
        )

    @classmethod
    def _at(cls, params: np.ndarray) -> "LineQualityModel":
        return cls(
            params[:-5].reshape(N_FEATURES, 3), params[-5:-1].reshape(2, 2), params[-1]
        )

    def _messages(self, lines: _Lines) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each line's unary, forward and backward log odds of being good. Both passes include the unary term."""
        n_before, n_after = lines.places()
        score_as_previous, score_as_current, score_as_next = (
            lines.features @ self.line_weights
        ).T
        unary = (
            self.bias
            + score_as_current
            + np.roll(score_as_previous, 1) * (n_before > 0)
            + np.roll(score_as_next, -1) * (n_after > 0)
        )
        unary[lines.blank] = BLANK_LINE_LOG_ODDS
        forward = forward_log_odds(unary, self.transitions, n_before)
        return (
            unary,
            forward,
            forward_log_odds(unary[::-1], self.transitions.T, n_after[::-1])[::-1],
        )

    def _negative_log_likelihood(
        self, lines: _Lines, line_labels: np.ndarray
    ) -> tuple[float, np.ndarray]:
        (n_before, n_after), (unary, forward, backward) = (
            lines.places(),
            self._messages(lines),
        )
        first_idx = np.flatnonzero(n_before == 0)
        rest_idx = np.flatnonzero(n_before > 0)
        marginal_logits = forward + backward - unary
        # Under the CRF the labels form a Markov chain. These are each line's log odds conditioned on the previous label.
        conditional_logits = (
            backward[rest_idx]
            + (self.transitions[:, 1] - self.transitions[:, 0])[:, None]
        )
        logits = np.concatenate(
            [
                marginal_logits[first_idx],
                np.choose(line_labels[rest_idx - 1], conditional_logits),
            ]
        )
        nll = np.sum(
            np.logaddexp(0, logits)
            - logits * line_labels[np.concatenate([first_idx, rest_idx])]
        )

        good_probs = sigmoid(marginal_logits)
        previous_probs = np.stack(
            [1 - good_probs[rest_idx - 1], good_probs[rest_idx - 1]]
        )
        expected_counts = np.column_stack(
            [
                (previous_probs * sigmoid(sign * conditional_logits)).sum(axis=1)
                for sign in (-1, 1)
            ]
        )
        observed_counts = np.bincount(
            2 * line_labels[rest_idx - 1] + line_labels[rest_idx], minlength=4
        )
        errors = (good_probs - line_labels) * ~lines.blank
        errors_by_offset = np.column_stack(
            [
                np.roll(errors, -1) * (n_after > 0),
                errors,
                np.roll(errors, 1) * (n_before > 0),
            ]
        )
        return nll, np.concatenate(
            [
                (lines.features.T @ errors_by_offset).ravel(),
                expected_counts.ravel() - observed_counts,
                [errors.sum()],
            ]
        )


def splice_junk_lines(
    texts: pa.Array, doc_labels: np.ndarray, junk_lines: pa.Array, seed: int
) -> tuple[pa.Array, np.ndarray]:
    """Insert a run of junk lines at a random position in about half of the good texts. Return all texts and line labels."""
    rng = random.Random(seed)
    augmented_texts = []
    all_line_labels = []
    for text, label in zip(texts, doc_labels):
        lines = text.as_py().split("\n")
        line_labels = [int(label)] * len(lines)
        pos = rng.randint(0, len(lines))
        if label and len(junk_lines):
            sampled_lines = [
                line.as_py()
                for line in rng.choices(junk_lines, k=rng.choice(SPLICED_LINE_COUNTS))
            ]
            lines[pos:pos], line_labels[pos:pos] = sampled_lines, [0] * len(
                sampled_lines
            )
        augmented_texts.append("\n".join(lines))
        all_line_labels += line_labels
    return pa.array(augmented_texts, texts.type), np.array(all_line_labels, int)


def forward_log_odds(
    unary: np.ndarray, transitions: np.ndarray, positions: np.ndarray
) -> np.ndarray:
    """Return forward-pass log odds for a batch of binary-label chains. `positions` is each line's index in its chain.

    The pass is a prefix product of 2 x 2 matrices computed by doubling, so a million lines take only 20 iterations.
    """
    transition_factors = np.where(
        positions > 0, np.exp(transitions - transitions.max())[:, :, None], 1
    )
    products = transition_factors * np.stack([sigmoid(-unary), sigmoid(unary)])
    stride = 1
    while len(indices := np.flatnonzero(positions >= stride)):
        left = products[:, :, indices - stride]
        right = products[:, :, indices]
        combined = left[:, :1] * right[0] + left[:, 1:] * right[1]
        products[:, :, indices] = combined / combined.sum(axis=(0, 1))
        stride *= 2
    bad_weight, good_weight = np.einsum(
        "in,ijn->jn", np.roll(products[0], 1, axis=1), transition_factors
    )
    return unary + np.log(good_weight / bad_weight)
