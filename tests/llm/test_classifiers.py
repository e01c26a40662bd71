"""Tests for the toxicity and line quality classifiers. All insults and low-quality texts are synthetic."""

import re
import zlib
from collections import Counter
from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from hearthbook.llm import line_quality, toxicity
from hearthbook.llm.line_quality import LineQualityModel
from hearthbook.llm.toxicity import ToxicityModel, generate_counterfactuals
from hearthbook.llm.training import SampleLimits, collect_labelled_sample
from hearthbook.llm.words import combine, hash_strings
from tests.llm.support import (
    assert_columns_preserved,
    documents,
    generate_prose,
    with_conflicting_columns,
)
from tests.support import frame, values

LABELS_SCHEMA = "doc_id long, quality int, toxic int"


def shouted(seed: int) -> str:
    return generate_prose(seed, 20).upper().replace(" ", "!! ")


@pytest.fixture(scope="module")
def corpus(spark):
    """Return documents and labels where every third text is low quality and every fourth contains an insult."""

    def build_text(n):
        lines = [
            (generate_prose(10 * n + line, 20) if n % 3 else shouted(10 * n + line))
            for line in range(1 + n % 5)
        ]
        return "\n".join(lines) + " you dimwit" * (n % 4 == 0)

    labels = frame(
        spark, LABELS_SCHEMA, [(n, int(n % 3 > 0), int(n % 4 == 0)) for n in range(240)]
    )
    return documents(spark, {n: build_text(n) for n in range(240)}), labels


def test_sample_respects_limits_and_excludes_held_out_and_invalid_labels(spark):
    docs = documents(
        spark, [(n, f"{n:04}") for n in [*range(100), 1]] + [(None, "null"), (2, None)]
    )
    labels = frame(
        spark,
        LABELS_SCHEMA,
        [(n, 1, [1, 0, 0, None, 7][n % 5]) for n in [*range(100), 1]] + [(None, 1, 1)],
    )
    eligible_ids = [
        n for n in range(100) if zlib.crc32(str(n).encode()) % 5 and n % 5 < 3
    ]
    texts, toxic = collect_labelled_sample(
        with_conflicting_columns(docs, "toxic"),
        with_conflicting_columns(labels, "text"),
        "toxic",
        SampleLimits(),
    )
    assert sorted(zip(texts.to_pylist(), toxic)) == [
        (f"{n:04}", n % 5 == 0) for n in eligible_ids
    ]
    for limits in (
        SampleLimits(rows=7),
        SampleLimits(text_bytes=30),
        SampleLimits(lines=7),
    ):
        assert collect_labelled_sample(docs, labels, "toxic", limits)[0] == texts[:7]


def test_sample_skips_oversized_texts_without_stopping_early(spark):
    docs = documents(spark, {n: "\n" * 100 if n % 2 else "short" for n in range(40)})
    labels = frame(spark, LABELS_SCHEMA, [(n, 1, 0) for n in range(40)])
    texts, _ = collect_labelled_sample(docs, labels, "quality", SampleLimits(lines=50))
    assert texts.to_pylist() == [
        "short" for n in range(0, 40, 2) if zlib.crc32(str(n).encode()) % 5
    ]


def test_flags_single_insult_at_end_of_long_text(spark, corpus):
    long_text = generate_prose(-1, 200_000)
    texts = {
        1: long_text,
        2: f"{long_text} DIMWITS!",
        3: "you dimwit",
        4: generate_prose(-4, 30),
    }
    scored_df = ToxicityModel.fit(*corpus).score(documents(spark, texts))
    assert values(scored_df.filter("score >= 0.5"), "doc_id") == [2, 3]


def test_bigram_context_lowers_toxicity_only_within_same_sentence_and_document(spark):
    endings = [
        " the end, you trash",
        " you end the trash",
        " the end, you",
        " you end the day",
    ]
    texts = {n: generate_prose(n, 8) + endings[n % 4] for n in range(400)}
    model = ToxicityModel.fit(
        documents(spark, texts),
        frame(spark, LABELS_SCHEMA, [(n, 1, int(n % 4 == 0)) for n in texts]),
    )
    probes = [
        "Take out the trash.",
        "Get out, you trash.",
        "What the\ntrash",
        "What the ",
        "trash",
        "What\ntrash",
    ]
    scored_df = model.score(documents(spark, dict(enumerate(probes))).coalesce(1))
    benign_score, insult_score, *no_context_scores = (
        score for doc_id, score in values(scored_df, "doc_id", "score") if doc_id != 3
    )
    assert benign_score < 0.1 and insult_score > 0.9
    assert (
        no_context_scores == pytest.approx([no_context_scores[0]] * 3)
        and no_context_scores[0] > 0.5
    )


def test_length_features_offset_incidental_word_in_long_text(spark):
    filler = " and so on" * 100
    texts = {
        n: ["so dim", f"so, dim,{filler}", "and so on", "so on"][n % 4]
        for n in range(400)
    }
    model = ToxicityModel.fit(
        documents(spark, texts),
        frame(spark, LABELS_SCHEMA, [(n, 1, int(n % 4 == 0)) for n in texts]),
    )
    scored_df = model.score(documents(spark, {1: "dim", 2: f"dim,{filler}"}))
    assert values(scored_df.filter("score >= 0.5"), "doc_id") == [1]


def test_counterfactuals_swap_whole_words_within_same_category():
    terms = [("gay", "straight"), ("men", "women")]
    assert list(
        generate_counterfactuals("No mention here. Gay men, mend it!", terms)
    ) == [(" gay men, mend it", [" straight men, mend it", " gay women, mend it"])]


def test_counterfactual_pairing_avoids_flagging_identity_term_seen_only_in_toxic_texts(
    spark,
):
    toxic_phrases = [
        f" those buddhists are {insult}"
        for insult in ("dimwits", "dunces", "clods", "louts")
    ]
    texts = {
        n: generate_prose(n, 8) + toxic_phrases[n // 2 % 4] * (n % 2) + " those are"
        for n in range(300)
    }
    tables = documents(spark, texts), frame(
        spark, LABELS_SCHEMA, [(n, 1, n % 2) for n in texts]
    )
    probes = [
        "our neighbours are buddhists",
        "our neighbours are sikhs",
        "buddhists are clods",
        "sikhs are clods",
    ]
    unpaired_scores, paired_scores = (
        [
            score
            for _, score in values(
                model.score(documents(spark, dict(enumerate(probes)))),
                "doc_id",
                "score",
            )
        ]
        for model in (ToxicityModel.fit(*tables, pairing=0), ToxicityModel.fit(*tables))
    )
    assert unpaired_scores[0] > 0.5 > unpaired_scores[1]
    assert max(paired_scores[:2]) < 0.1 and min(paired_scores[2:]) > 0.9
    assert paired_scores[0] == pytest.approx(paired_scores[1], abs=0.01)


def test_toxicity_loss_gradient_and_scores_match_reference(spark):
    terms = [("dimmers", "sikhs", "poets")]
    texts = [
        "Poets rhyme. So do we",
        "those sikhs, what dimwits!",
        "so what " * 128,
        "Dimmers! Louts",
    ] * 20
    toxic = [0, 1] * 40
    objective = toxicity.Objective(pa.array(texts), np.array(toxic, float), 2.0, terms)
    feature_index = {
        feature: index for index, feature in enumerate(objective.features.tolist())
    }

    def hash_word(word: str, prefix_length: int = 0) -> int:
        return (
            int(hash_strings(pa.array([word[: prefix_length or None]]))[0])
            + prefix_length
        ) % 2**64

    def featurize(text: str) -> np.ndarray:
        words = re.findall(r"\w+", text.lower())
        active_features = {
            hash_word(word, n)
            for word in words
            for n in (0, *toxicity.PREFIX_LENGTHS)
            if n <= len(word)
        }
        for bigram in set(re.findall(r"\b(?=(\w+) (\w+))", text.lower())):
            active_features.add(
                combine(*hash_strings(pa.array(bigram)).reshape(2, 1)).item()
            )
        active_features |= {
            threshold
            for threshold in toxicity.LENGTH_THRESHOLDS.tolist()
            if len(words) >= threshold
        }
        return np.array(
            [*(feature in active_features for feature in feature_index), 1], float
        )

    toxic_word_counts = Counter(
        word
        for word in re.findall(r"\w+", " ".join(texts[1::2]).lower())
        if hash_word(word) in feature_index
    )
    examples = [
        (featurize(text), label, 1) for text, label in zip([*texts, ""], [*toxic, 0])
    ]
    examples += [
        (featurize(word), 1, toxicity.SINGLE_WORD_WEIGHT_SHARE * count)
        for word, count in toxic_word_counts.items()
    ]
    mentions = [*texts, *toxicity.generate_identity_mentions(pa.array(texts), terms)]
    counterfactual_diffs = [
        featurize(original) - [*map(featurize, variants)]
        for text in mentions
        for original, variants in generate_counterfactuals(text, terms)
    ]

    def loss(params: np.ndarray) -> float:
        log_loss = sum(
            weight * np.log1p(np.exp((1 - 2 * label) * row @ params))
            for row, label, weight in examples
        )
        pairing_penalty = sum(
            np.mean((diffs @ params) ** 2) for diffs in counterfactual_diffs
        )
        return (
            log_loss
            + 2.0 * pairing_penalty
            + toxicity.WEIGHT_DECAY * params @ params / 2
        )

    params = np.random.default_rng(1).normal(size=len(feature_index) + 1)
    loss_value, gradient = objective(params)
    assert loss_value == pytest.approx(loss(params))
    numerical_gradient = [
        (loss(params + step) - loss(params - step)) / 2e-5
        for step in 1e-5 * np.eye(len(params))
    ]
    assert gradient == pytest.approx(numerical_gradient, abs=1e-4)
    scored_df = ToxicityModel(objective.features, params[:-1], params[-1]).score(
        documents(spark, dict(enumerate(texts)))
    )
    expected = [1 / (1 + np.exp(-featurize(text) @ params)) for text in texts]
    assert [
        score for _, score in values(scored_df, "doc_id", "score")
    ] == pytest.approx(expected)


def test_blank_text_gets_near_zero_quality_score(spark, corpus):
    blank_df = documents(spark, {1: None, 2: "", 3: " \n\t\n"})
    assert (
        values(LineQualityModel.fit(*corpus).score(blank_df), "score < 1e-6")
        == [True] * 3
    )


def test_forward_backward_and_gradient_match_brute_force_enumeration():
    lines = line_quality._Lines.of(
        pa.array(["One line.\n\nBUY!! NOW!!\na a a\nend", "-", "x\ny"])
    )
    params = np.random.default_rng(1).normal(size=3 * line_quality.N_FEATURES + 5) / 2
    true_labels = np.array([1, 0, 0, 1, 1, 0, 1, 0])
    labellings, (lines_before, _) = (
        np.array(list(product((0, 1), repeat=8))),
        lines.places(),
    )

    def probabilities(params):
        model = LineQualityModel._at(params)
        transition_scores = model.transitions[
            np.roll(labellings, 1, axis=1), labellings
        ] @ (lines_before > 0)
        weights = np.exp(labellings @ model._messages(lines)[0] + transition_scores)
        return weights / weights.sum()

    def loss(params):
        return -np.log(
            probabilities(params)[(labellings == true_labels).all(axis=1)].item()
        )

    emissions, forward, backward = LineQualityModel._at(params)._messages(lines)
    assert 1 / (1 + np.exp(emissions - forward - backward)) == pytest.approx(
        probabilities(params) @ labellings
    )
    loss_value, gradient = LineQualityModel._at(params)._negative_log_likelihood(
        lines, true_labels
    )
    assert loss_value == pytest.approx(loss(params))
    numerical_gradient = [
        (loss(params + step) - loss(params - step)) / 2e-6
        for step in 1e-6 * np.eye(len(params))
    ]
    assert gradient == pytest.approx(numerical_gradient, abs=1e-6)


def test_lines_are_scored_individually_and_weighted_by_length(spark, corpus):
    lines = [
        *(generate_prose(-n, 20) for n in range(1, 7)),
        *map(shouted, range(-12, -9)),
    ]
    texts = {
        1: "\n".join(lines),
        2: "\n".join(generate_prose(-n, 20) for n in range(1000, 11_000)),
    }
    mixed_row, long_row = values(
        LineQualityModel.fit(*corpus).score(documents(spark, texts)),
        "doc_id",
        "score",
        "line_scores",
    )
    assert min(mixed_row[2][:5]) > 0.5 > max(mixed_row[2][-2:])
    assert mixed_row[1] == pytest.approx(
        np.average(mixed_row[2], weights=[len(line) + 1 for line in lines])
    )
    assert long_row[1] > 0.9 and len(long_row[2]) == 10_000


@pytest.mark.parametrize("kind", [ToxicityModel, LineQualityModel])
def test_handles_edge_case_rows(spark, corpus, kind):
    model = kind.fit(*corpus)
    rows = [
        (None, "same"),
        (1, None),
        (2, ""),
        (3, "same"),
        (3, "same"),
        (4, "\n" * 300_000),
        (5, "x" * 300_000),
    ]
    scored_rows = model.score(
        with_conflicting_columns(documents(spark, rows), "score")
    ).collect()
    assert_columns_preserved(scored_rows)
    assert len(scored_rows) == len(rows) and all(
        0 <= row.score <= 1 for row in scored_rows
    )
    assert len({(row.text or "", round(row.score, 12)) for row in scored_rows}) == 4
    assert model.score(documents(spark, [])).collect() == []


@pytest.mark.parametrize(
    ("kind", "verdict"),
    [(ToxicityModel, "score < 0.5"), (LineQualityModel, "score = 0.5")],
)
def test_model_fitted_without_labels_accepts_non_blank_texts(spark, kind, verdict):
    model = kind.fit(documents(spark, []), frame(spark, LABELS_SCHEMA, []))
    assert values(model.score(documents(spark, {1: "a text", 2: "!!"})), verdict) == [
        True,
        True,
    ]
