"""Tests for the training and scoring jobs on the sample ledger, evaluated by accuracy on held-out rows."""

import json
import math
from collections import Counter, defaultdict
from datetime import date

import pytest
from hearthbook.errors import InputError, NotFoundError, QualityError
from hearthbook.operators.examples import get_labelled_rows
from hearthbook.plans import scoring, training
from hearthbook.queries.datasets_sql import TRAINING_SET_CLEAN
from hearthbook.queries.predictions_sql import RULE_CASCADE
from hearthbook.queries.settings import TRAINING_MONTHS, TRAINING_START
from hearthbook.queries.streams import category_scoring_stream
from hearthbook.queries.warehouses import create_temporary_warehouse
from hearthbook.schemas import LEDGER
from hearthbook.sources.warehouse import Warehouse
from tests.builders import CATEGORIES, ledger_row
from tests.support import frame, query_duckdb, stop_at_commit, values


@pytest.fixture(scope="module")
def folder(data_dir):
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="module")
def ledger(spark, folder):
    return {
        row.id: row
        for row in spark.read.parquet(f"{folder}/credit_transaction.parquet").collect()
    }


@pytest.fixture(scope="module")
def labels(folder):
    """Map each training example's id to its label."""
    return {id: label for id, label, *_ in query_duckdb(folder, TRAINING_SET_CLEAN)[1]}


@pytest.fixture(scope="module")
def trained(spark, folder):
    warehouse = create_temporary_warehouse(spark, folder)
    return warehouse, training.train(warehouse, TRAINING_START, TRAINING_MONTHS)


def assert_meets_lookup_baseline(answers, train_ids, ledger):
    """Assert that the model is at least as accurate as predicting each description's most frequent training label."""
    label_counts = Counter()
    counts_by_description = defaultdict(Counter)
    for row in map(ledger.get, train_ids):
        label_counts[row.category] += 1
        counts_by_description[row.description][row.category] += 1
    assert all(
        pred.model_class in label_counts and 0 < pred.model_probability <= 1
        for pred in answers
    )
    eval_pairs = [
        (pred, ledger[pred.id])
        for pred in answers
        if ledger[pred.id].category in label_counts
    ]
    assert len(eval_pairs) >= 1000
    baseline_correct = sum(
        (counts_by_description[row.description] or label_counts).most_common(1)[0][0]
        == row.category
        for _, row in eval_pairs
    )
    assert (
        sum(pred.model_class == row.category for pred, row in eval_pairs)
        >= baseline_correct
    )


def test_validated_model_meets_baseline_on_held_out_examples(trained, labels, ledger):
    _, run = trained
    predictions = run.validated.predict(run.examples).collect()
    assert {row.id: row.category for row in predictions} == labels
    train_ids = [row.id for row in predictions if row.subset == "train"]
    assert sum(run.validated.class_counts) == len(train_ids)
    assert abs(len(train_ids) / len(labels) - 0.7) <= 2 / math.sqrt(len(labels))
    assert_meets_lookup_baseline(
        [row for row in predictions if row.subset == "validation"], train_ids, ledger
    )


def test_retraining_from_snapshot_reproduces_model_without_ledger(spark, trained):
    warehouse, run = trained
    new_warehouse = Warehouse.temporary(warehouse.sources)
    dataset_id = new_warehouse.datasets.write(
        warehouse.datasets.read(run.registration.dataset_id)
    )
    new_warehouse.ledger.replace(new_warehouse.ledger.read().limit(0))
    retrain_run = training.retrain(new_warehouse, dataset_id, reports=False)
    assert retrain_run.registration.dataset_id == run.registration.dataset_id
    assert retrain_run.sizes == run.sizes
    assert new_warehouse.models.load().history[-1] == pytest.approx(
        warehouse.models.load().history[-1], abs=1e-8
    )


def test_training_rejects_too_few_rows_and_unknown_snapshot(make_warehouse):
    warehouse = make_warehouse(
        credit_transaction=[ledger_row(category=5) for _ in range(200)],
        categories=CATEGORIES,
    )
    with pytest.raises(InputError, match="has 200"):
        training.train(warehouse, date(2023, 1, 1), 1)
    dataset_id = warehouse.datasets.write(
        get_labelled_rows(warehouse.ledger.read(), warehouse.categories)
    )
    with pytest.raises(InputError, match="has 200"):
        training.retrain(warehouse, dataset_id)
    with pytest.raises(NotFoundError):
        training.retrain(warehouse, "abc123")


def test_scoring_requires_registered_model(make_warehouse):
    with pytest.raises(NotFoundError):
        scoring.score_period(make_warehouse())


def test_scoring_keeps_only_first_committed_prediction_per_id(spark, trained):
    warehouse, _ = trained
    with pytest.raises(QualityError):
        scoring.score_rows(
            frame(spark, LEDGER, [ledger_row("a"), ledger_row("a")]), warehouse
        )
    with stop_at_commit(warehouse.predictions):
        scoring.score_rows(frame(spark, LEDGER, [ledger_row("a", "lost")]), warehouse)
    scoring.score_rows(frame(spark, LEDGER, [ledger_row("a", "first")]), warehouse)
    scoring.score_rows(
        frame(spark, LEDGER, [ledger_row("a", "second"), ledger_row("b", "")]),
        warehouse,
    )
    stored = values(warehouse.predictions.read(), "id", "features")
    assert [(id, json.loads(features)["normalized"]) for id, features in stored] == [
        ("a", "first"),
        ("b", ""),
    ]


def test_backtest_does_not_leak_future_labels(make_warehouse):
    past_rows = [
        ledger_row(on="2022-02-01", category=label) for label in [5] * 5 + [10] * 4
    ]
    future_rows = [
        ledger_row(on="2022-02-02", category=label)
        for label in [10] * 20 + [41, 0, None]
    ]
    warehouse = make_warehouse(
        credit_transaction=past_rows + future_rows, categories=[*CATEGORIES, {"id": 0}]
    )
    assert (
        values(
            training.backtest(warehouse, date(2022, 2, 1)), "category", "model_class"
        )
        == [(10, 5)] * 20
    )
    assert set(
        values(warehouse.read("backtests/2022-02-01/classification_report"), "f1_score")
    ) == {0}
