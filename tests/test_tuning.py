"""Tests for cross-validation, hyperparameter search and label review, using synthetic merchants, labels and noise."""

import json
import math
import random
from collections import Counter
from dataclasses import replace
from types import SimpleNamespace

import pytest

from hearthbook.config import Config, ModelParams, Training
from hearthbook.errors import ConfigError, InputError
from hearthbook.learning.folds import Folds
from hearthbook.learning.models import RoundScore
from hearthbook.learning.search import (
    Trial,
    build_parameter_grid,
    race_candidates,
    select_trial_by_one_std_error,
)
from hearthbook.operators.label_noise import LabelNoise
from hearthbook.plans import tuning
from tests.support import frame, values

EXAMPLES_SCHEMA = "id string, normalized string, category long"
CONFIG = Config(
    training=Training(features=("normalized",)), model=ModelParams(rounds=2)
)


def test_each_group_is_assigned_to_one_fold_regardless_of_row_order(spark):
    rows = [
        (str(n), f"shop{n % 30}" if n % 7 else None, 1 if n % 50 else None)
        for n in range(300)
    ]
    folds, reversed_folds = (
        Folds.deal(frame(spark, EXAMPLES_SCHEMA, data), 3, ["normalized"])
        for data in (rows, rows[::-1])
    )
    assignments = values(folds.examples, "id", "normalized", "fold")
    assert assignments == values(reversed_folds.examples, "id", "normalized", "fold")
    assert (len(assignments), len({row[1:] for row in assignments}), folds.numbers) == (
        294,
        31,
        [0, 1, 2],
    )


def test_cross_validation_rejects_invalid_input_and_config(spark, make_warehouse):
    examples_df = frame(spark, EXAMPLES_SCHEMA, [(str(n), "shop", 1) for n in range(9)])
    warehouse = make_warehouse()
    for df, group_col in (
        (examples_df, "normalized"),
        (examples_df.limit(0), "id"),
        (examples_df, "town"),
    ):
        with pytest.raises(InputError):
            Folds.deal(df, 3, [group_col])
    for grid in (
        {"depth": []},
        {"depth": 3},
        {"depth": [0]},
        {"width": [1]},
        {"kind": ["Oracle"]},
    ):
        with pytest.raises(ConfigError):
            tuning.tune(examples_df, warehouse, grid, CONFIG)
    with pytest.raises(ConfigError, match="folds"):
        tuning.review_labels(examples_df, warehouse, CONFIG, folds=1)
    with pytest.raises(ConfigError, match="semantic_class"):
        tuning.review_labels(
            examples_df,
            warehouse,
            Config(training=Training(features=("semantic_class",))),
        )


def test_out_of_fold_predictions_have_no_group_leakage(spark):
    rows = [(str(n), f"shop{n % 12}", n % 12) for n in range(120)]
    probabilities_df = Folds.deal(
        frame(spark, EXAMPLES_SCHEMA, rows), 2, ["normalized"]
    ).probabilities(CONFIG)
    assert probabilities_df.filter("class_id = category").isEmpty()
    totals = dict(values(probabilities_df.groupBy("id").sum("probability")))
    assert totals == pytest.approx({key: 1 for key, *_ in rows})


def test_pruning_low_probability_classes_preserves_noise_estimate(spark):
    rng = random.Random(2)
    rows = [
        (str(n), f"shop{n % 20}", n % 20 if rng.random() < 0.9 else rng.randrange(21))
        for n in range(600)
    ]
    folds = Folds.deal(frame(spark, EXAMPLES_SCHEMA, rows), 2)
    probability_dfs = [folds.probabilities(CONFIG, prune) for prune in (False, True)]
    assert probability_dfs[1].count() < probability_dfs[0].count() / 4
    full_noise, pruned_noise = map(LabelNoise.estimate, probability_dfs)
    assert values(pruned_noise.labels) == values(full_noise.labels)
    assert (
        values(pruned_noise.confident) == values(full_noise.confident)
        and not pruned_noise.suspects().isEmpty()
    )


def test_successive_halving_evaluates_only_finalists_on_all_folds(spark):
    call_counts = Counter()

    def fake_score(config: Config, fold: int) -> list[RoundScore]:
        call_counts[config.model.depth, fold] += 1
        return [
            RoundScore(
                rounds, config.model.depth / 10 + rounds / 1000 + fold / 100, 0.5
            )
            for rounds in (1, 2)
        ]

    folds = SimpleNamespace(examples=spark.range(0), numbers=range(5), score=fake_score)
    trials = race_candidates(
        folds,
        CONFIG,
        build_parameter_grid(CONFIG.model, {"depth": [1, 8, 2, 7, 3, 6, 4, 5]}),
    )
    assert [trial.fold_count for trial in trials[::2]] == [1, 5, 1, 5, 1, 2, 1, 2]
    assert (len(call_counts), call_counts.total(), trials[0].standard_error) == (
        18,
        18,
        None,
    )
    assert select_trial_by_one_std_error(trials) == pytest.approx(
        (1, 1, 5, 0.821, math.sqrt(2.5 / 5) / 100, 0.5)
    )


def test_selects_smaller_model_within_one_standard_error():
    single_fold = Trial(0, 1, 1, 0.99, None, 0)
    small = Trial(1, 2, 3, 0.90, 0.1, 0)
    large = Trial(2, 9, 3, 0.92, 0.03, 0)
    assert select_trial_by_one_std_error([single_fold, small, large]) == small
    assert (
        select_trial_by_one_std_error(
            [single_fold, small, large._replace(standard_error=0.01)]
        ).candidate
        == 2
    )


def test_tuning_selects_and_registers_boosted_trees_for_feature_interactions(
    spark, make_warehouse
):
    rows = [
        (str(n), f"c{n % 4}", f"s{n // 4 % 4}", (n + n // 4) % 2) for n in range(800)
    ]
    examples_df = frame(
        spark, "id string, card string, sector string, category long", rows
    )
    warehouse = make_warehouse()
    config = replace(
        CONFIG,
        training=Training(features=("card", "sector")),
        model=ModelParams(rounds=3),
    )
    report_df = tuning.tune(
        examples_df,
        warehouse,
        {"kind": ["CountMixture", "BoostedTrees"]},
        config,
        folds=2,
    )
    (chosen,), model = report_df.filter("chosen").collect(), warehouse.models.load()
    assert (
        json.loads(chosen.parameters) == {"kind": "BoostedTrees"}
        and chosen.accuracy > 0.95
    )
    assert max(values(report_df.filter("candidate = 0"), "accuracy")) < 0.6
    assert (model.params.kind, model.params.rounds, sum(model.class_counts)) == (
        "BoostedTrees",
        chosen.rounds,
        800,
    )
    assert values(warehouse.read("model_reports/1/search")) == values(report_df)


def test_label_review_detects_mislabelled_rows_and_suggests_correct_labels(
    spark, make_warehouse
):
    rng = random.Random(1)
    warehouse = make_warehouse()
    mislabelled_ids = set(rng.sample(range(1200), 60))
    rows = [
        (
            str(n),
            f"shop{n % 40}",
            (n + (n in mislabelled_ids) * rng.randrange(1, 4)) % 4,
        )
        for n in range(1200)
    ]
    suspects_df = tuning.review_labels(
        frame(spark, EXAMPLES_SCHEMA, rows), warehouse, CONFIG, folds=3
    )
    detected = set(values(suspects_df, "id", "likely_class"))
    expected = {(str(n), n % 4) for n in mislabelled_ids}
    assert detected <= expected and len(detected) >= 0.8 * len(expected)
    noise_df = warehouse.read("label_review/noise")
    assert values(noise_df, "sum(estimated_count)") == pytest.approx([1200])
    assert values(
        noise_df.filter("likely_class != category"), "sum(estimated_count)"
    ) == pytest.approx([60], rel=0.25)
