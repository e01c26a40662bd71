"""Tests for bootstrap confidence intervals and model promotion. Merchants, labels and predictions are synthetic."""

import hashlib
import math
import random
from bisect import bisect_right
from dataclasses import replace

import numpy as np
import pytest

from hearthbook.config import Config, ModelParams, Training
from hearthbook.errors import ConfigError, InputError, NotFoundError
from hearthbook.learning.models import fit_model
from hearthbook.operators.bootstrap import POISSON_CDF_THRESHOLDS, Bootstrap
from hearthbook.periods import resolve_period
from hearthbook.plans.promotion import challenge
from hearthbook.plans.training import prepare_period_examples
from tests.builders import CATEGORIES, day, ledger_row
from tests.support import frame, get_shuffle_row_counts, values

CASES_SCHEMA = "shop string, true_class int, old int, new int"


def hash_to_uint32(*parts: object) -> int:
    text = ":".join(str(part) for part in parts if part is not None)
    return int(hashlib.md5(text.encode()).hexdigest()[:8], 16)


def compute_overall_metrics(pairs: list[tuple]) -> np.ndarray:
    """Return accuracy, macro F1 and weighted F1 for (label, prediction) pairs."""
    y_true, y_pred = zip(*pairs)
    f1 = {
        c: 2 * pairs.count((c, c)) / (y_true.count(c) + y_pred.count(c))
        for c in {*y_true, *y_pred} - {None}
    }
    return np.array(
        [
            np.mean([a == b for a, b in pairs]),
            np.mean([*f1.values()]),
            np.mean([*map(f1.get, y_true)]),
        ]
    )


def test_compare_matches_explicit_cluster_resampling(spark):
    rng = random.Random(1)
    shops = [None, "", *(f"shop{i}" for i in range(40))]
    class_choices = ([1, 2, 3], [1, 2, 3, None], [1, 1, 2, 4])
    rows = [(rng.choice(shops), *map(rng.choice, class_choices)) for _ in range(300)]

    def score_models(cases: list[tuple]) -> list[np.ndarray]:
        return [
            compute_overall_metrics([(case[1], case[column]) for case in cases])
            for column in (2, 3)
        ]

    def resample(replicate: int) -> list[tuple]:
        weights = [
            bisect_right(POISSON_CDF_THRESHOLDS, hash_to_uint32(7, bucket, replicate))
            for bucket in range(16)
        ]
        return [
            row for row in rows for _ in range(weights[hash_to_uint32(7, row[0]) % 16])
        ]

    gains = [
        new - old
        for old, new in (
            score_models(resample(replicate)) for replicate in range(1, 31)
        )
    ]
    old, new = score_models(rows)
    bootstrap = Bootstrap("shop", confidence=0.8, replicates=30, buckets=16, seed=7)
    actual = values(
        bootstrap.compare(
            frame(spark, CASES_SCHEMA, [*rows, ("unlabelled", None, 1, 2)]),
            "old",
            "new",
        )
    )
    assert [row[0] for row in actual] == ["accuracy", "macro_f1", "weighted_f1"]
    expected = np.column_stack(
        [old, new, new - old, *np.quantile(gains, [0.1, 0.9], axis=0)]
    )
    assert np.array([row[1:] for row in actual]) == pytest.approx(expected)


def test_interval_width_depends_on_cluster_count(spark):
    cases = spark.range(40_000).selectExpr(
        "id", "id % 400 AS shop", "1 true_class", "int(id % 5 > 0) predicted_class"
    )
    for cluster_col, num_clusters in (("id", 40_000), ("shop", 400)):
        recall = (
            Bootstrap(cluster_col)
            .class_intervals(cases)
            .filter("class_id = 1 AND metric = 'recall'")
            .first()
        )
        assert recall.low < recall.estimate == 0.8 < recall.high
        assert recall.high - recall.low == pytest.approx(
            2 * 1.96 * math.sqrt(0.8 * 0.2 / num_clusters), rel=0.2
        )


def test_compare_shuffles_only_counts_and_identical_predictions_have_zero_gain(spark):
    cases = spark.range(0, 200_000, 1, 4).selectExpr(
        "IF(id % 3 = 0, 0, id) shop", "id % 4 true_class", "id % 2 answer"
    )
    comparison_df = Bootstrap("shop", replicates=20, buckets=50).compare(
        cases, "answer", "answer"
    )
    assert max(get_shuffle_row_counts(comparison_df)) <= 4 * 50 * 2 * 4
    assert values(comparison_df, "gain", "low", "high") == [(0, 0, 0)] * 3


def test_empty_input_returns_no_scores_and_invalid_settings_raise(spark):
    assert (
        Bootstrap("shop", buckets=2)
        .compare(frame(spark, CASES_SCHEMA, []), "old", "new")
        .isEmpty()
    )
    with pytest.raises(InputError, match="town"):
        Bootstrap("town").class_intervals(frame(spark, CASES_SCHEMA, []), "old")
    for options in ({"confidence": 1}, {"replicates": 1}, {"buckets": 10**6}):
        with pytest.raises(ConfigError):
            Bootstrap(**options)


def test_challenger_is_registered_only_if_significantly_better(make_warehouse):
    ledger = [
        ledger_row(
            n, f"shop{n % 40}", category=(17, 20)[n % 2], category_raw="ab"[n % 2]
        )
        for n in range(400)
    ]
    warehouse = make_warehouse(credit_transaction=ledger, categories=CATEGORIES)
    period = resolve_period(day("2023-01-01"), 1)
    baseline = Config(
        {},
        {},
        training=Training(features=("account_number",)),
        model=ModelParams(rounds=1),
    )
    challenger = replace(
        baseline, training=Training(features=("category_raw",), seed=5)
    )
    with pytest.raises(NotFoundError):
        challenge(warehouse, period, challenger)
    warehouse.models.register(
        fit_model(prepare_period_examples(warehouse, period, baseline), baseline),
        baseline,
    )

    assert (
        values(
            challenge(warehouse, period, challenger), "promoted", "new_score", "low > 0"
        )
        == [(True, 1, True)] * 3
    )
    assert (
        warehouse.models.latest().config == challenger
        and sum(warehouse.models.load().class_counts) == 400
    )
    assert (
        values(challenge(warehouse, period, challenger), "promoted", "gain")
        == [(False, 0)] * 3
    )
    assert warehouse.models.latest().version == 2
    assert values(warehouse.read("model_reports/1/challenge"), "promoted") == [True] * 3
