import random
from collections import Counter
from statistics import mean

import pytest

from hearthbook.operators.label_noise import LabelNoise
from tests.support import frame, values

SCORES_SCHEMA = "id int, category long, class_id long, probability double"


def test_suspects_and_matrix_match_reference_implementation(spark):
    rng = random.Random(1)
    labels = {key: rng.choice([1, 1, 1, 2, 3, 4]) for key in range(400)}
    # Multiples of 1/8 produce many ties. Class 4 is never scored, and class 5 never appears as a label.
    scores = {
        key: {cls: rng.randrange(9) / 8 for cls in rng.sample([1, 2, 3, 5], 3)}
        for key in labels
    }
    rows = [
        (key, labels[key], *score) for key in labels for score in scores[key].items()
    ]
    edge_case_rows = [
        *rows[:50],
        (None, 1, 1, 1.0),
        (900, None, 1, 1.0),
        (901, 1, None, 1.0),
        (902, 1, 1, None),
    ]
    noise = LabelNoise.estimate(
        frame(spark, SCORES_SCHEMA, rows + edge_case_rows).selectExpr(
            "*", "0 AS threshold"
        )
    )

    thresholds = {
        label: mean(scores[key].get(label, 0) for key in labels if labels[key] == label)
        for label in (1, 2, 3)
    }
    likely_classes = {}
    for key, probabilities in scores.items():
        if candidates := [
            cls for cls in thresholds if probabilities.get(cls, 0) >= thresholds[cls]
        ]:
            likely_classes[key] = min(
                candidates,
                key=lambda cls: (-probabilities[cls], cls != labels[key], cls),
            )
    margins = [
        (key, cls, scores[key][cls] - scores[key].get(labels[key], 0))
        for key, cls in likely_classes.items()
    ]
    assert values(noise.suspects(), "id", "likely_class", "margin") == [
        row for row in margins if row[2] > 0
    ]

    confident_counts = Counter(
        (labels[key], cls) for key, cls in likely_classes.items()
    )
    label_totals = Counter(labels.values())
    confident_totals = Counter(labels[key] for key in likely_classes)
    expected = {
        cell: count * label_totals[cell[0]] / confident_totals[cell[0]]
        for cell, count in confident_counts.items()
    }
    matrix = noise.matrix().collect()
    assert {row[:2]: row.confident_count for row in matrix} == confident_counts
    assert {row[:2]: row.estimated_count for row in matrix} == pytest.approx(expected)


def test_identical_probabilities_meet_mean_threshold(spark):
    noise = LabelNoise.estimate(
        frame(spark, SCORES_SCHEMA, [(key, 1, 1, 0.1) for key in range(3)])
    )
    assert values(noise.matrix()) == [(1, 1, 3, 1, 3)] and noise.suspects().isEmpty()


def test_empty_scores_return_empty_matrix_and_suspects(spark):
    noise = LabelNoise.estimate(frame(spark, SCORES_SCHEMA, []))
    assert noise.matrix().isEmpty() and noise.suspects().isEmpty()
