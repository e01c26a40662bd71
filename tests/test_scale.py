"""Scalability tests: skewed keys are split across partitions, and scans use column pruning and predicate pushdown."""

import math
import random
import re
from fractions import Fraction
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from hearthbook.config import Config
from hearthbook.learning import mixture
from hearthbook.learning.models import fit_model
from hearthbook.operators import keyed
from hearthbook.operators.examples import SCORING_COLUMNS
from hearthbook.operators.ranking import exact_quantiles, with_row_number, sort_rows
from hearthbook.plans.scoring import Scorer
from hearthbook.plans.training import prepare_examples
from hearthbook.queries import (
    budget,
    collection,
    datasets,
    evaluation,
    merchants,
    predictions,
)
from hearthbook.workspace import (
    job_scratch,
    materialize,
    materialized,
    run_concurrently,
)
from tests.builders import (
    CATEGORIES,
    HOUSEHOLDS,
    feature_cache_row,
    expense,
    knowledge_graph_result,
    ledger_row,
)
from tests.support import (
    frame,
    get_partition_sizes,
    settings,
    get_shuffle_row_counts,
    values,
)

# Lower the thresholds so that a few thousand rows behave like a large table.
CLUSTER_LIKE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.files.maxPartitionBytes": "16k",
    "spark.sql.adaptive.coalescePartitions.enabled": False,
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": 2,
    "spark.sql.adaptive.forceOptimizeSkewedJoin": False,
}
NO_SKEW_JOIN_CONF = CLUSTER_LIKE_CONF | {"spark.sql.adaptive.skewJoin.enabled": False}


@pytest.fixture
def plan_of(spark, capsys):
    def explain(df):
        capsys.readouterr()
        with settings(spark, {"spark.sql.maxMetadataStringLength": 1000}):
            df.explain()
        return capsys.readouterr().out

    return explain


def test_row_numbers_are_correct_when_duplicates_span_range_partitions(spark):
    rng = random.Random(5)
    rows = [("hot", 7)] * 1500 + [
        (rng.choice(["hot", "cold", None, "z"]), rng.randrange(50)) for _ in range(1500)
    ]
    rng.shuffle(rows)
    with settings(spark, CLUSTER_LIKE_CONF):
        df = materialize(frame(spark, "name string, value int", rows).repartition(8))
        partition_sizes_df = (
            sort_rows(df, ["name", "value"]).groupBy(F.spark_partition_id()).count()
        )
        assert max(values(partition_sizes_df, "count")) < 1000
        numbered_rows = with_row_number(
            df, "number", [F.desc("value")], ["name"]
        ).collect()
    for name in ("hot", "cold", None, "z"):
        expected = list(
            enumerate(
                sorted((value for group, value in rows if group == name), reverse=True),
                1,
            )
        )
        assert (
            sorted((row.number, row.value) for row in numbered_rows if row.name == name)
            == expected
        )


def test_global_row_number_avoids_single_partition(spark):
    with settings(spark, CLUSTER_LIKE_CONF):
        numbered_df = with_row_number(
            spark.range(5000).repartition(5), "number", [F.desc("id")]
        )
        assert len(numbered_df.inputFiles()) > 4
        assert values(numbered_df) == [(id, 5000 - id) for id in range(5000)]


@pytest.mark.parametrize("size", [0, 1, 4, 1001])
def test_quantiles_are_exact(spark, size):
    rng = random.Random(size)
    amounts = sorted(
        rng.choice([-9.9, rng.randrange(-500, 500) / 4, rng.random()])
        for _ in range(size)
    )
    quantiles = [Fraction(1, 4), Fraction(1, 2), Fraction(3, 4), Fraction(1)]
    with settings(spark, CLUSTER_LIKE_CONF):
        actual = exact_quantiles(
            frame(spark, "amount double", [(a,) for a in [None, *amounts]]),
            "amount",
            quantiles,
        )
    assert actual == [amounts[math.ceil(q * size) - 1] for q in quantiles if size]


def test_join_splits_hot_keys_without_losing_rows(spark, monkeypatch):
    monkeypatch.setattr(keyed, "MIN_ROWS_PER_PART", 50)
    text_expr = "CASE WHEN id % 2 = 0 THEN 'hot' WHEN id % 3 = 0 THEN NULL ELSE concat('shop ', id % 200) END AS text"
    df = spark.range(0, 9000, 1, 32).selectExpr("id", text_expr)
    with settings(spark, NO_SKEW_JOIN_CONF):
        joined_df = keyed.derive_per_distinct_value(
            df, "text", lambda texts: texts.withColumn("loud", F.upper("text"))
        )
        assert values(joined_df, "id", "text", "loud") == values(
            df, "id", "text", "upper(text)"
        )
        assert max(get_partition_sizes(joined_df)) < 2250


@pytest.fixture
def skewed_warehouse(make_warehouse, monkeypatch):
    """Build a warehouse with 12,000 rows per transaction table, half of them sharing one account and merchant."""
    monkeypatch.setattr(keyed, "MIN_ROWS_PER_PART", 50)
    keys = [
        ("4417", "market") if n % 2 else (f"a{n % 500}", f"shop {n % 700}")
        for n in range(12_000)
    ]
    return make_warehouse(
        credit_transaction=[
            ledger_row(None, text, account_number=account, category=20)
            for account, text in keys
        ],
        clean_transactions=[
            expense("2024-06-02", 1, account_number=account) for account, _ in keys
        ],
        feature_cache=[
            feature_cache_row(
                "market",
                "places",
                place_results=knowledge_graph_result("Market", "Grocer"),
            )
        ],
        household_accounts=[*HOUSEHOLDS, {"account_number": "4417", "household_id": 9}],
        categories=CATEGORIES,
    )


@pytest.mark.parametrize("query", ["places", "themes"])
def test_skewed_merchant_and_account_are_spread_across_partitions(
    spark, skewed_warehouse, monkeypatch, query
):
    monkeypatch.setattr(budget, "sort_rows", lambda rows, order: rows)
    run_query = {
        "places": merchants.place_enrichment,
        "themes": budget.mtd_expense_rows,
    }[query]
    with settings(
        spark, NO_SKEW_JOIN_CONF | {"spark.sql.files.maxPartitionBytes": "4k"}
    ):
        partition_sizes = get_partition_sizes(
            run_query(spark, skewed_warehouse.sources.folder)
        )
    assert (sum(partition_sizes), len(partition_sizes)) == (12_000, 8)
    assert max(partition_sizes) < 3000


def test_scoring_shuffles_transactions_only_by_merchant_text_and_account(
    spark, skewed_warehouse, monkeypatch
):
    # At this threshold, names and accounts are too large to broadcast, while the other features still fit.
    monkeypatch.setattr(mixture, "BROADCAST_BYTES", 5000)
    ledger_df = skewed_warehouse.ledger.read()
    config = Config()
    scorer = Scorer(
        fit_model(prepare_examples(ledger_df, skewed_warehouse, config), config), config
    )
    with settings(
        spark, NO_SKEW_JOIN_CONF | {"spark.sql.files.maxPartitionBytes": "4k"}
    ):
        predictions_df = scorer.predict(
            ledger_df.select(*SCORING_COLUMNS), skewed_warehouse.lookups()
        )
        assert [
            count for count in get_shuffle_row_counts(predictions_df) if count > 1000
        ] == [12_000, 12_000]
        assert max(get_partition_sizes(predictions_df)) < 3000


def test_skew_join_optimization_applies_after_aggregation(spark, plan_of):
    df = spark.range(0, 9000, 1, 16).selectExpr(
        "xxhash64(id) AS id", "IF(id % 3 = 0, 0, id % 200) AS key"
    )
    with settings(spark, CLUSTER_LIKE_CONF):
        joined_df = keyed.join_null_safe(df, df.groupBy("key").count(), ["key"])
        assert len(joined_df.collect()) == 9000
    assert "skew=true" in plan_of(joined_df)


@pytest.mark.parametrize(
    ("query", "pushed", "unread"),
    [
        (budget.budget_totals, "GreaterThanOrEqual(date,2024-06-01)", "description"),
        (datasets.scoring_extract, "LessThanOrEqual(date,2024-02-29)", "notes"),
        (
            datasets.training_set_clean,
            "LessThanOrEqual(processed_date,2023-08-01)",
            "notes",
        ),
        (merchants.search_enrichment, "EqualTo(provider,search)", "place_results"),
        (collection.scrape_run_parameters, "", "payload"),
        (predictions.rule_cascade, "", "charged_amount"),
        (evaluation.confusion_matrix, "", "description"),
    ],
)
def test_scans_are_pruned_and_plans_avoid_python_udfs_and_cross_joins(
    spark, data_dir, plan_of, query, pushed, unread
):
    plan = plan_of(query(spark, str(data_dir / "sf0.001")))
    assert pushed in plan
    assert not any(unread in schema for schema in re.findall("ReadSchema: .*", plan))
    assert not re.search("Python|Cartesian|NestedLoop", plan)


def test_materialized_removes_only_its_own_checkpoint_subdirectory(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    retained_df = materialize(spark.range(3))
    paths_before = set(checkpoint_dir.iterdir())
    with materialized(spark.range(3)) as df:
        assert all(str(checkpoint_dir) in file for file in df.inputFiles())
    assert (set(checkpoint_dir.iterdir()), retained_df.count()) == (paths_before, 3)


def test_job_scratch_cleans_up_data_materialized_by_worker_threads(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    paths_before = set(checkpoint_dir.iterdir())
    with job_scratch():
        run_concurrently(spark, lambda: materialize(materialize(spark.range(3))))
        assert len(set(checkpoint_dir.iterdir()) - paths_before) == 2
    assert set(checkpoint_dir.iterdir()) == paths_before
