"""Scalability tests for what CountMixture computes and materializes per row when comparing sizes or models."""

import random

import pytest

from hearthbook.config import Config, ModelParams, Training
from hearthbook.learning import mixture, models
from hearthbook.learning.mixture import CountMixture
from hearthbook.plans import training
from hearthbook.workspace import materialize
from tests.builders import CATEGORIES, ledger_row
from tests.support import get_executed_plan_nodes, frame, settings, values


@pytest.fixture(scope="module")
def rows(spark):
    rng = random.Random(1)
    records = [
        (
            n,
            f"s{rng.randrange(200)}",
            rng.choice(["a", "b", None]),
            rng.randrange(5) * 3,
        )
        for n in range(400)
    ]
    return materialize(
        frame(spark, "id long, shop string, sector string, label long", records)
    )


@pytest.fixture(scope="module")
def model(rows):
    return CountMixture.fit(
        rows.filter("id < 200"), "label", ["shop", "sector"], ModelParams(rounds=3)
    )


def test_predict_by_size_matches_separate_predictions_per_size(model, rows):
    predictions_df = model.predict_by_size(rows, [1, 3])
    assert predictions_df.columns == [*rows.columns, "rounds", "model_class"]
    for size in (1, 3):
        expected = values(model.at_size(size).predict(rows), "id", "model_class")
        assert (
            values(predictions_df.filter(f"rounds = {size}"), "id", "model_class")
            == expected
        )
    assert model.predict_by_size(rows.filter("id < 0"), [1]).isEmpty()
    # Spark would interpret a higher-order function's lambda once per class per row.
    assert "lambdafunction" not in get_executed_plan_nodes(predictions_df)[0].toString()


def test_model_comparison_materializes_only_required_columns(model, rows, monkeypatch):
    materialized_columns = []
    monkeypatch.setattr(
        models,
        "materialize",
        lambda df: materialized_columns.extend(df.columns) or materialize(df),
    )
    assert values(models.count_disagreements(model, model, rows)) == [(400, 0)]
    assert materialized_columns == ["shop", "sector", "first_class"]


def test_predict_does_not_shuffle_class_shares_with_input_rows(
    spark, model, rows, monkeypatch
):
    expected = values(model.predict(rows), "id", "model_class", "model_probability")
    monkeypatch.setattr(mixture, "BROADCAST_BYTES", 0)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        predictions_df = model.predict(rows)
        shuffle_schemas = [
            node.schema().fieldNames()
            for node in get_executed_plan_nodes(predictions_df)
            if node.nodeName() == "Exchange"
        ]
        actual = values(predictions_df, "id", "model_class", "model_probability")
    input_shuffle_schemas = [
        list(names) for names in shuffle_schemas if "id" in list(names)
    ]
    assert len(input_shuffle_schemas) == 2 and not any(
        name.startswith("_shares") for names in input_shuffle_schemas for name in names
    )
    assert actual == [
        (id, label, pytest.approx(probability, abs=1e-12))
        for id, label, probability in expected
    ]


def test_training_reports_reuse_single_evidence_lookup(
    rows, make_warehouse, monkeypatch
):
    config = Config(
        training=Training(features=("shop", "sector")), model=ModelParams(rounds=1)
    )
    examples_df = rows.selectExpr(
        "*", "label AS category", "IF(id < 200, 'train', 'validation') AS subset"
    )
    warehouse = make_warehouse()
    calls = []
    original_weigh = CountMixture._weigh
    monkeypatch.setattr(
        CountMixture,
        "_weigh",
        lambda *args: calls.append(args) or original_weigh(*args),
    )
    run = training.train_on_examples(examples_df, warehouse, config)
    assert len(calls) == 1
    expected = dict(
        values(
            models.feature_importance(run.validated, rows.filter("id >= 200")),
            "feature",
            "importance",
        )
    )
    actual = dict(
        values(
            warehouse.read("model_reports/1/feature_importance"),
            "feature",
            "importance",
        )
    )
    assert actual == pytest.approx(expected)


def test_fit_and_register_materializes_only_labels_and_features(
    make_warehouse, monkeypatch
):
    ledger = [ledger_row(None, f"shop {n % 3}", category=20) for n in range(9)]
    warehouse = make_warehouse(credit_transaction=ledger, categories=CATEGORIES)
    materialized_columns = []
    config = Config(
        training=Training(features=("normalized",)), model=ModelParams(rounds=1)
    )
    monkeypatch.setattr(
        training,
        "materialize",
        lambda rows: materialized_columns.extend(rows.columns) or materialize(rows),
    )
    training.fit_and_register(warehouse.ledger.read(), warehouse, config)
    assert materialized_columns == ["category", "normalized"]
    assert values(warehouse.models.load().spreads.filter("signal = 1"), "support") == [
        3,
        3,
        3,
    ]
