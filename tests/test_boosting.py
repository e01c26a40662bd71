"""Tests for boosted trees: class statistics against reference counts, parity with Spark ML, and holdout accuracy."""

import math
import random
from collections import Counter
from dataclasses import replace

import numpy as np
import pytest
from pyspark.ml.classification import GBTClassifier

from hearthbook.config import ModelParams
from hearthbook.errors import ConfigError
from hearthbook.learning import boosting, class_statistics, trees
from hearthbook.learning.boosting import BoostedTrees
from hearthbook.learning.class_statistics import ClassStatistics, Signal, count_values
from hearthbook.learning.models import count_disagreements
from hearthbook.plans import scoring, training
from hearthbook.queries.settings import (
    SCORING_START,
    TRAINING_MONTHS,
    TRAINING_START,
    TREE_CONFIG,
)
from hearthbook.queries.warehouses import create_temporary_warehouse
from tests.support import frame, get_partition_sizes, values
from tests.test_training import assert_meets_lookup_baseline

PARAMS = ModelParams(kind="BoostedTrees", rounds=4)


@pytest.mark.parametrize("broadcast_bytes", [0, 2**20])
def test_out_of_fold_statistics_exclude_own_fold(spark, monkeypatch, broadcast_bytes):
    monkeypatch.setattr(class_statistics, "BROADCAST_BYTES", broadcast_bytes)
    rng = random.Random(1)
    rows = [
        (f"shop {int(rng.expovariate(0.1))}", rng.randrange(4), rng.randrange(3))
        for _ in range(200)
    ]
    examples_df = frame(spark, "name string, _class int, _fold int", rows)
    signals = [Signal(["name"], "name")]
    value_counts = count_values(examples_df, signals, folds=3)
    for statistics in (
        ClassStatistics.of_other_folds(value_counts, signals),
        ClassStatistics.of_all(value_counts, signals),
    ):
        encoded_rows = statistics.join(examples_df).collect()
        assert len(encoded_rows) == len(rows)
        for row in encoded_rows:
            excluded_fold = row["_fold"] if statistics.out_of_fold else None
            counts = Counter(
                label
                for name, label, fold in rows
                if name == row["name"] and fold != excluded_fold
            )
            assert bool(evidence := row["_evidence0"]) == bool(counts)
            if counts:
                assert (evidence.support, evidence.leader) == (
                    counts.total(),
                    max(sorted(counts), key=counts.get),
                )
                assert evidence.shares == pytest.approx(
                    {label: count / counts.total() for label, count in counts.items()}
                )


def test_extracted_trees_match_spark_model_predictions(spark, monkeypatch):
    inputs = np.random.default_rng(1).normal(size=(400, 3)).round(1)
    train_df = frame(
        spark,
        "inputs array<double>, answer boolean",
        [(x, x[0] * x[1] > 0) for x in inputs.tolist()],
    )
    expected, original_fit = [], GBTClassifier.fit

    def fit_and_record_probabilities(estimator, df):
        model = original_fit(estimator, df)
        expected.extend(row.probability[1] for row in model.transform(df).collect())
        return model

    monkeypatch.setattr(GBTClassifier, "fit", fit_and_record_probabilities)
    ensemble = trees.grow_trees(train_df, PARAMS)
    (log_odds,), (bias, contributions) = trees.predict_log_odds(
        ensemble, inputs, [4]
    ), trees.compute_feature_contributions(ensemble, inputs)
    assert trees.probability(log_odds) == pytest.approx(expected)
    assert bias + contributions.sum(axis=1) == pytest.approx(log_odds)


def test_learns_interaction_of_individually_uninformative_features(spark):
    rows = [
        (f"c{n % 6}", f"s{n // 6 % 6}", n % 7 / 2, 10 + (n + n // 6) % 3)
        for n in range(36 * 28)
    ]
    examples_df = frame(
        spark, "card string, sector string, amount double, label long", rows
    )
    model = BoostedTrees.fit(
        examples_df, "label", ["card", "sector", "amount"], replace(PARAMS, rounds=6)
    )
    assert [signal.features for signal in model.statistics.signals[3:]] == [
        ("card", "sector")
    ]
    assert values(model.predict(examples_df), "avg(int(model_class = label))") == [1]


def test_hashing_feature_groups_preserves_information_gain(spark):
    rng = random.Random(1)
    groups = [["card"], ["card", "shop"]]
    rows = [
        dict(card=rng.choice("abc"), shop=rng.choice("abc"), _class=rng.randrange(2))
        for _ in range(90)
    ]
    examples_df = frame(spark, "card string, shop string, _class int", rows)
    hashed_df = class_statistics._hashed(
        examples_df, {"card": "card", "shop": "shop"}, groups
    )
    assert dict(hashed_df.dtypes)["value"] == "bigint"

    def compute_loo_gain(row, group):
        other_labels = [
            other["_class"]
            for other in rows
            if other is not row and all(other[col] == row[col] for col in group)
        ]
        return math.log(
            (other_labels.count(row["_class"]) / 0.5 + 1) / (len(other_labels) + 1)
        )

    expected = [sum(compute_loo_gain(row, group) for row in rows) for group in groups]
    assert class_statistics._loo_information_gain(
        hashed_df, [0.5, 0.5], 1.0
    ) == pytest.approx(expected, abs=1e-3)


def test_accuracy_improves_with_more_boosting_rounds(spark):
    points = np.random.default_rng(2).uniform(-1, 1, (4000, 3)).tolist()
    df = frame(
        spark,
        "x double, y double, z double, label long",
        [(x, y, z, int(x * y > z)) for x, y, z in points],
    )
    model = BoostedTrees.fit(
        df.filter("hash(x) % 4 != 0"), "label", [*"xyz"], replace(PARAMS, rounds=12)
    )
    predictions_df = model.predict_by_size(df.filter("hash(x) % 4 = 0"), [1, 12])
    ((initial_accuracy, final_accuracy),) = values(
        predictions_df,
        *[
            f"avg(int(model_class = label)) FILTER (WHERE rounds = {n})"
            for n in (1, 12)
        ],
    )
    assert initial_accuracy + 0.02 < final_accuracy > 0.9
    assert values(
        model.at_size(1).predict(df.filter("hash(x) % 4 = 0")),
        "avg(int(model_class = label))",
    ) == [initial_accuracy]


def test_handles_single_class_and_unseen_or_missing_values(spark):
    schema = "normalized string, amount double, label long"
    examples_df = frame(
        spark, schema, [("a", None, 5), (None, None, 5), ("b", 1.0, None)]
    )
    model = BoostedTrees.fit(examples_df, "label", ["normalized", "amount"], PARAMS)
    unlabeled_df = frame(
        spark,
        schema,
        [("new", float("nan"), None), (None, float("inf"), None), ("", None, None)],
    )
    assert (
        values(model.predict(unlabeled_df), "model_class", "model_probability > 0.5")
        == [(5, True)] * 3
    )
    assert model.predict(unlabeled_df.limit(0)).isEmpty()
    assert (model.varies("normalized"), model.varies("amount")) == (True, False)


def test_training_partitions_respect_per_task_row_limit(spark, monkeypatch):
    partition_sizes = []
    monkeypatch.setattr(boosting, "CASES_PER_TASK", 100)
    monkeypatch.setattr(
        boosting,
        "grow_trees",
        lambda df, params: partition_sizes.extend(get_partition_sizes(df)),
    )
    examples_df = spark.range(1000, numPartitions=1).selectExpr(
        "id", "'cafe' AS shop", "id % 2 AS label"
    )
    BoostedTrees.fit(examples_df, "label", ["shop"], PARAMS)
    assert sum(partition_sizes) == 2000 and max(partition_sizes) <= 100


@pytest.mark.parametrize(
    "option", [{"depth": 0}, {"learning_rate": 1.5}, {"folds": 1}, {"combinations": -1}]
)
def test_rejects_invalid_hyperparameters(option):
    with pytest.raises(ConfigError):
        replace(PARAMS, **option)


@pytest.fixture(scope="module")
def trained(spark, data_dir):
    warehouse = create_temporary_warehouse(spark, str(data_dir / "sf0.01"))
    config = replace(TREE_CONFIG, model=PARAMS)
    return warehouse, training.train(warehouse, TRAINING_START, TRAINING_MONTHS, config)


def test_ledger_model_meets_lookup_baseline_and_writes_reports(trained):
    warehouse, run = trained
    predictions = run.validated.predict(run.examples).collect()
    ledger = warehouse.ledger.read().collect()
    train_ids = [row.id for row in predictions if row.subset == "train"]
    assert_meets_lookup_baseline(
        [row for row in predictions if row.subset != "train"],
        train_ids,
        {row.id: row for row in ledger},
    )
    sizes_df = warehouse.read("model_reports/1/sizes")
    assert values(sizes_df.drop("chosen")) == run.sizes
    assert values(sizes_df.filter("chosen"), "rounds") == [
        len(warehouse.models.load().trees)
    ]
    importance = dict(
        values(
            warehouse.read("model_reports/1/feature_importance"),
            "feature",
            "importance",
        )
    )
    assert (
        sum(importance.values()) == pytest.approx(100)
        and importance["normalized"] > 5 * importance["weekday"]
    )


def test_registered_model_supports_scoring_and_suggestions(trained):
    warehouse, run = trained
    scoring.score_period(warehouse, SCORING_START, 1)
    scored_df = warehouse.predictions.read().join(warehouse.ledger.read(), "id")
    assert values(scored_df, "avg(int(model_class = category))")[0] > 0.8
    suggestions_df = scoring.Scorer.latest(warehouse).suggest(
        warehouse.ledger.matching(scored_df), warehouse.lookups()
    )
    assert values(suggestions_df.filter("place = 1"), "id", "class_id") == values(
        scored_df, "id", "model_class"
    )

    reloaded_model = warehouse.models.load(
        warehouse.models.register(run.validated, TREE_CONFIG).location
    )
    assert values(count_disagreements(run.validated, reloaded_model, run.examples)) == [
        (run.examples.count(), 0)
    ]


def test_feature_contributions_sum_to_predicted_probability(trained):
    _, run = trained
    validation_df = training.subset(run.examples, "validation")
    contributions_df = (
        run.validated.explain(validation_df)
        .groupBy("id", "base_probability")
        .sum("contribution")
    )
    reconstructed = dict(
        values(contributions_df, "id", "base_probability + `sum(contribution)`")
    )
    assert reconstructed == pytest.approx(
        dict(values(run.validated.predict(validation_df), "id", "model_probability"))
    )
