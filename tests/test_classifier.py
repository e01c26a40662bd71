"""Test the classifier against a pure-Python reference implementation on a small dataset with edge cases."""

import hashlib
import random
import re
from collections import Counter, defaultdict
from dataclasses import replace
from math import copysign, floor, log2, sumprod

import pytest

from hearthbook.config import Config, ModelParams, Training
from hearthbook.errors import ConfigError, InputError, NotFoundError
from hearthbook.learning import mixture, models
from hearthbook.learning.registry import ModelRegistry
from hearthbook.sources.files import Location
from hearthbook.workspace import materialize
from tests.support import frame, values

EXAMPLES_SCHEMA = "id int, category bigint, normalized string, constant string, charged_amount double, weekday int"
CONFIG = Config(
    training=Training(features=("normalized", "constant", "charged_amount", "weekday")),
    model=ModelParams(rounds=3, smoothing=2.0),
)


def make_rows(count, seed):
    rng = random.Random(seed)
    merchants = {"bakery": 20, "דלק": 17, "cinema": 5, "": 10}
    rows = []
    for id in range(count):
        name, label = rng.choice(list(merchants.items()))
        noisy_label = label if rng.random() < 0.6 else rng.choice([5, 10, 17, 20, 33])
        name_variant = rng.choice(
            [
                name,
                f"{name} {rng.randrange(40)}",
                f"paypal {name} {rng.randrange(40)}",
                None,
            ]
        )
        rows.append(
            (
                id,
                noisy_label,
                name_variant,
                "same",
                rng.choice([0.0, -3.5, -80.0, 80.0, None]),
                rng.randrange(7),
            )
        )
    return rows


TRAIN_ROWS = make_rows(300, seed=1)
NEW_ROWS = [*make_rows(80, seed=2), (80, 5, "never seen", "other", 1e9, None)]


WORDS_SIGNAL_INDEX = 2


def extract_signal_values(row):
    """Return the set of values for each signal. Only the one at `WORDS_SIGNAL_INDEX` can be empty or multi-valued."""
    _, _, name, constant, amount, weekday = row
    amount_bin = (
        None if amount is None else copysign(floor(2 * log2(1 + abs(amount))), amount)
    )
    return [
        {"overall"},
        {name or ""},
        set(re.findall(r"[^\W\d]+", name or "")),
        {constant},
        {amount_bin},
        {weekday},
    ]


def fit_reference_model():
    """Fit the reference model and return its final weights and a function that predicts a row's class probabilities."""
    smoothing = CONFIG.model.smoothing
    counts = defaultdict(Counter)
    for row in TRAIN_ROWS:
        for signal, signal_values in enumerate(extract_signal_values(row)):
            for value in signal_values:
                counts[signal, value][row[1]] += 1

    def compute_evidence(row, label, left_out):
        class_counts = counts[0, "overall"]
        total_mass = [1, 0, 0, 0, 0, 0]
        label_mass = [class_counts[label] / class_counts.total(), 0, 0, 0, 0, 0]
        for signal, signal_values in list(enumerate(extract_signal_values(row)))[1:]:
            for c in (counts[signal, value] for value in signal_values):
                purity = (
                    sum((count / c.total()) ** 2 for count in c.values())
                    if signal == WORDS_SIGNAL_INDEX
                    else 1
                )
                total_mass[signal] += (
                    purity * (c.total() - left_out) / (c.total() - left_out + smoothing)
                )
                label_mass[signal] += (
                    purity * (c[label] - left_out) / (c.total() - left_out + smoothing)
                )
        return total_mass, label_mass

    weights = [1.0] * 6
    for _ in range(CONFIG.model.rounds):
        leave_one_out = [
            compute_evidence(row, row[1], left_out=1) for row in TRAIN_ROWS
        ]
        unnormalized = [
            weight
            * sum(
                label_mass[n] / sumprod(weights, label_mass)
                for _, label_mass in leave_one_out
            )
            / sum(
                total_mass[n] / sumprod(weights, total_mass)
                for total_mass, _ in leave_one_out
            )
            for n, weight in enumerate(weights)
        ]
        weights = [weight / sum(unnormalized) for weight in unnormalized]

    def predict_proba(row):
        evidence = {
            label: compute_evidence(row, label, left_out=0)
            for label in sorted(counts[0, "overall"])
        }
        return {
            label: sumprod(weights, label_mass) / sumprod(weights, total_mass)
            for label, (total_mass, label_mass) in evidence.items()
        }

    return weights, predict_proba


@pytest.fixture(scope="module")
def model(spark):
    return models.fit_model(
        materialize(frame(spark, EXAMPLES_SCHEMA, TRAIN_ROWS)), CONFIG
    )


@pytest.fixture(scope="module")
def new_rows(spark):
    return materialize(frame(spark, EXAMPLES_SCHEMA, NEW_ROWS))


def test_weights_and_predictions_match_reference(model, new_rows):
    weights, predict_proba = fit_reference_model()
    assert model.history[-1] == pytest.approx(weights, abs=1e-6)
    expected = [
        max(predict_proba(row).items(), key=lambda pair: pair[1]) for row in NEW_ROWS
    ]
    assert {probability > 0.5 for _, probability in expected} == {True, False}
    predictions = values(
        model.predict(new_rows), "id", "model_class", "model_probability"
    )
    assert predictions == [
        (id, label, pytest.approx(p, abs=1e-6))
        for id, (label, p) in enumerate(expected)
    ]


def test_top_k_classes_match_reference(model, new_rows):
    _, predict_proba = fit_reference_model()
    expected = [
        (row[0], rank, label, pytest.approx(probability, abs=1e-6))
        for row in NEW_ROWS
        for rank, (label, probability) in enumerate(
            Counter(predict_proba(row)).most_common(3), 1
        )
    ]
    assert (
        values(
            model.likeliest_classes(new_rows, 3),
            "id",
            "place",
            "class_id",
            "probability",
        )
        == expected
    )


def test_model_is_unchanged_when_signals_exceed_broadcast_threshold(
    spark, model, new_rows, monkeypatch
):
    expected = values(model.predict(new_rows), "id", "model_class")
    monkeypatch.setattr(mixture, "BROADCAST_BYTES", 0)
    no_broadcast_model = models.fit_model(
        materialize(frame(spark, EXAMPLES_SCHEMA, TRAIN_ROWS)), CONFIG
    )
    assert no_broadcast_model.history[-1] == pytest.approx(model.history[-1], abs=1e-8)
    assert values(no_broadcast_model.predict(new_rows), "id", "model_class") == expected


def test_unseen_merchant_is_classified_by_second_word(spark, model):
    unseen = [
        (id, None, name, "same", 0.0, 1)
        for id, name in enumerate(["paypal cinema", "paypal דלק", "new bakery"])
    ]
    assert values(
        model.predict(frame(spark, EXAMPLES_SCHEMA, unseen)), "id", "model_class"
    ) == [(0, 5), (1, 17), (2, 20)]


@pytest.mark.parametrize("chosen", [33, 99])
def test_attributions_sum_to_probability_for_any_trained_class(model, new_rows, chosen):
    _, predict_proba = fit_reference_model()
    expected = [
        (
            row[0],
            label,
            pytest.approx(probs[label], abs=1e-6),
            pytest.approx(0, abs=1e-9),
            0,
        )
        for row, probs in zip(NEW_ROWS, map(predict_proba, NEW_ROWS))
        for label in sorted({chosen, row[1], max(probs, key=probs.get)} & set(probs))
    ]
    residual_expr = "score - base_value - normalized_effect - constant_effect - charged_amount_effect - weekday_effect"
    attributions_df = models.compute_class_attributions(model, new_rows, chosen)
    assert (
        values(
            attributions_df, "id", "class_id", "score", residual_expr, "constant_effect"
        )
        == expected
    )


def test_single_class_importance_is_split_among_non_constant_features(spark):
    df = materialize(
        frame(
            spark,
            EXAMPLES_SCHEMA,
            [(id, 5, f"shop {id}", "same", -9.0 - id / 100, 3) for id in range(9)],
        )
    )
    assert values(models.feature_importance(models.fit_model(df, CONFIG), df)) == [
        ("charged_amount", 50, 1),
        ("constant", 0, 3),
        ("normalized", 50, 2),
        ("weekday", 0, 4),
    ]


def test_contributions_sum_to_predicted_probability(model, new_rows):
    explanations = model.explain(new_rows).collect()
    assert len(explanations) == 4 * len(NEW_ROWS)
    totals = Counter()
    for row in explanations:
        totals[row.id] += row.contribution
    assert all(
        row.base_probability + totals[row.id] == pytest.approx(row.model_probability)
        for row in explanations
    )


def test_merchant_ranks_first_and_constant_feature_has_zero_importance(model, new_rows):
    ranking = values(
        models.feature_importance(model, new_rows), "place", "feature", "importance"
    )
    assert (ranking[0][:2], ranking[3]) == ((1, "normalized"), (4, "constant", 0))
    assert sum(importance for *_, importance in ranking) == pytest.approx(100)


def test_per_round_score_matches_model_truncated_to_that_round(model, new_rows):
    scores = models.evaluate_rounds(model, new_rows)
    assert [score.rounds for score in scores] == [1, 2, 3]
    first_round_df = model.at_size(1).predict(new_rows)
    assert values(first_round_df, "avg(int(model_class = category))") == [
        pytest.approx(scores[0].accuracy)
    ]


def test_select_best_rounds_breaks_ties_by_fewest_rounds():
    assert (
        models.select_best_rounds(
            [
                models.RoundScore(*row)
                for row in [(1, 0.5, 0.9), (2, 0.8, 0.1), (3, 0.8, 0.2)]
            ]
        )
        == 2
    )


def test_fit_requires_at_least_one_example(spark, new_rows):
    with pytest.raises(InputError):
        models.fit_model(frame(spark, EXAMPLES_SCHEMA, []), CONFIG)
    one_row_model = models.fit_model(
        frame(spark, EXAMPLES_SCHEMA, TRAIN_ROWS[:1]), CONFIG
    )
    assert set(
        values(one_row_model.predict(new_rows), "model_class", "model_probability")
    ) == {(TRAIN_ROWS[0][1], 1)}


def test_fit_rejects_unknown_model_kind(new_rows):
    with pytest.raises(ConfigError):
        models.fit_model(
            new_rows, replace(CONFIG, model=ModelParams(kind="Crystal ball"))
        )


def test_registry_retains_all_versions(spark, tmp_path, model, new_rows):
    registry = ModelRegistry(Location(spark, str(tmp_path)))
    for location in (None, str(tmp_path / "nowhere")):
        with pytest.raises(NotFoundError):
            registry.load(location)

    first = registry.register(model, CONFIG, "abc")
    duplicate = registry.register(model, CONFIG)
    truncated = registry.register(model.at_size(1), CONFIG)
    assert [entry.version for entry in registry.registrations()] == [1, 2, 3]
    assert re.fullmatch(r"\d{12}-CountMixture", first.model_name)
    assert (
        hashlib.sha256(first.params.encode()).hexdigest()
        == first.artifact_id
        == duplicate.artifact_id
    )
    assert first.artifact_id in first.location != duplicate.location
    assert registry.latest().artifact_id == truncated.artifact_id != first.artifact_id
    assert registry.registrations()[0].config == CONFIG
    assert registry.load().params.rounds == 1
    assert values(
        models.count_disagreements(model, registry.load(first.location), new_rows)
    ) == [(len(NEW_ROWS), 0)]
