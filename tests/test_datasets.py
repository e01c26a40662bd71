import math
import random
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from hearthbook.config import Config, Training
from hearthbook.operators import examples
from hearthbook.operators.profiling import compare_fingerprints
from hearthbook.queries import datasets as queries
from hearthbook.queries.datasets_sql import TRAINING_EXTRACT
from hearthbook.schemas import DATE, DOUBLE, STRING, make_struct
from hearthbook.sources.datasets import DatasetStore
from hearthbook.sources.files import Location
from tests.builders import CATEGORIES, ledger_row
from tests.support import assert_matches_sql, frame, values

SNAPSHOT_SCHEMA = make_struct(first=STRING, day=DATE, amount=DOUBLE, last=STRING)


@pytest.fixture
def store(spark, tmp_path):
    return DatasetStore(Location(spark, str(tmp_path)), SNAPSHOT_SCHEMA)


def test_snapshot_round_trips_arbitrary_text(spark, store):
    rng = random.Random(3)
    fragments = [
        '"',
        ",",
        "\\",
        " ",
        "\t",
        "\r",
        "\n",
        "\0",
        "#",
        "%",
        "%0A",
        "%NULL",
        "007",
        "\ufeff",
        "\x85",
        "ש😀",
    ]
    texts = [None, "", *fragments] + [
        "".join(rng.choices(fragments, k=rng.randint(2, 5))) for _ in range(2000)
    ]
    rows = [
        (text, date(2024, 2, 29), rng.choice([-0.07, 1e12, None]), rng.choice(texts))
        for text in texts
    ]
    df = frame(
        spark,
        SNAPSHOT_SCHEMA,
        [*rows, (None,) * 4, ("", None, None, ""), ("x" * 200_000, None, None, None)],
    )
    assert values(store.read(store.write(df))) == values(df)


def test_identical_snapshots_are_deduplicated(spark, store):
    df = frame(spark, SNAPSHOT_SCHEMA, [{"first": "a"}, {"first": "b"}])
    dataset_id = store.write(df)
    assert (
        store.write(df.repartition(3).sortWithinPartitions(F.desc("first")))
        == dataset_id
    )
    (attempt_dir,) = (Path(store.location.path) / dataset_id).iterdir()
    assert (
        next(attempt_dir.glob("*.csv"))
        .read_text()
        .startswith("first,day,amount,last\n")
    )


def test_unknown_and_incomplete_snapshots_read_as_empty(spark, store, tmp_path):
    df = frame(spark, SNAPSHOT_SCHEMA, [{"first": "a"}])
    dataset_id = DatasetStore(store.location / "elsewhere", SNAPSHOT_SCHEMA).write(df)
    incomplete_dir = tmp_path / dataset_id / "0000"
    incomplete_dir.mkdir(parents=True)
    (incomplete_dir / "part-0.csv").write_text("first,day,amount,last\nhalf,,,\n")
    for unknown_id in (dataset_id, "abc123", "*", ""):
        assert store.read(unknown_id).isEmpty()
    assert values(store.read(store.write(df)), "first") == ["a"]


def test_sample_training_extract_round_trips_through_snapshot(spark, data_dir):
    df = queries.training_snapshot_roundtrip(spark, str(data_dir / "sf0.01"))
    assert_matches_sql(df.drop("dataset_id"), data_dir / "sf0.01", TRAINING_EXTRACT)


def test_fingerprints_detect_content_changes_and_ignore_row_order(spark):
    tables = {
        "original": [("ab", None), ("c", "d")],
        "reordered": [("c", "d"), ("ab", None)],
        "blank": [("ab", ""), ("c", "d")],
        "moved": [(None, "ab"), ("c", "d")],
        "recut": [("ab", None), ("cd", "")],
        "mixed": [("ab", "d"), ("c", None)],
        "first thrice": [("ab", None)] * 3 + [("c", "d")],
        "second thrice": [("ab", None)] + [("c", "d")] * 3,
        "empty": [],
    }
    variants = {
        name: frame(spark, "left string, right string", rows)
        for name, rows in tables.items()
    }
    comparisons = compare_fingerprints(variants, "original").collect()
    assert len({row.fingerprint for row in comparisons}) == len(tables) - 1
    assert {row.variant for row in comparisons if row.same_as_original} == {
        "original",
        "reordered",
    }


def test_training_examples_omit_rare_and_excluded_labels(make_warehouse):
    rows = [
        ledger_row(category=label) for label in [5] * 5 + [10] * 4 + [41] * 5 + [99] * 5
    ]
    warehouse = make_warehouse(credit_transaction=rows, categories=CATEGORIES)
    labelled_df = examples.get_labelled_rows(
        warehouse.ledger.read(), warehouse.categories
    )
    duplicated_df = labelled_df.unionByName(labelled_df.filter("category = 5"))
    training_df = examples.build_training_examples(
        duplicated_df, warehouse.lookups(), Config(), drop_repeats=True
    )
    assert values(training_df, "category") == [5] * 5


def test_split_ratio_holds_for_each_label_and_month(spark, data_dir):
    input_dir = data_dir / "sf0.1"
    dates_df = spark.read.parquet(str(input_dir / "credit_transaction.parquet")).select(
        "id", "processed_date"
    )
    split_df = queries.train_validation_split(spark, str(input_dir)).join(
        dates_df, "id"
    )
    for group_col in (
        F.lit("all"),
        F.col("category"),
        F.trunc("processed_date", "month"),
    ):
        for _, size, train_ratio in (
            split_df.groupBy(group_col)
            .agg(F.count("*"), F.expr("avg(int(subset = 'train'))"))
            .collect()
        ):
            assert size < 100 or abs(train_ratio - 0.7) <= 2.5 / math.sqrt(size)


def test_split_depends_on_seed_but_not_partitioning(spark):
    df = spark.range(200).selectExpr("string(id) AS id")
    split = values(examples.with_train_validation_split(df, Training()))
    assert (
        values(examples.with_train_validation_split(df.repartition(7), Training()))
        == split
    )
    assert values(examples.with_train_validation_split(df, Training(seed=43))) != split
