from collections import Counter

import pytest

from hearthbook.config import Config
from hearthbook.operators.leakage import TEXT_FEATURES, audit_split
from hearthbook.plans import training
from hearthbook.queries.settings import TRAINING_PERIOD
from hearthbook.queries.warehouses import create_temporary_warehouse
from tests.support import frame, values


def reference_leakage_audit(examples: list, features: tuple[str, ...]) -> list[tuple]:
    keys = [
        features,
        ("normalized", "type"),
        ("normalized", "type", "category"),
        *zip([*TEXT_FEATURES, "category"]),
    ]
    counts = Counter(
        (key, *map(row.__getitem__, key))
        for row in examples
        if row.subset == "train"
        for key in keys
    )
    audit = []
    for row in sorted(examples, key=lambda row: row.id):
        (
            duplicate_count,
            merchant_count,
            merchant_label_count,
            *feature_counts,
            label_count,
        ) = (counts[key, *map(row.__getitem__, key)] for key in keys)
        findings = (
            duplicate_count,
            merchant_count,
            merchant_label_count,
            [name for name, count in zip(TEXT_FEATURES, feature_counts) if not count],
            not label_count,
        )
        audit.append(
            (
                row.id,
                row.category,
                row.subset,
                *(findings if row.subset == "validation" else [None] * 5),
            )
        )
    return audit


def test_training_split_audit_matches_reference_implementation(spark, data_dir):
    warehouse = create_temporary_warehouse(spark, str(data_dir / "sf0.01"))
    examples = training.prepare_period_examples(
        warehouse, TRAINING_PERIOD, Config()
    ).collect()
    expected = reference_leakage_audit(examples, Config().training.features)
    assert values(training.audit_split(warehouse, TRAINING_PERIOD)) == expected

    validation_rows = [row for row in expected if row[2] == "validation"]
    shares = dict(values(warehouse.read("split_audit/shares"), "finding", "share"))
    finding_names = (
        "twin",
        "known_merchant",
        "agreeing_merchant",
        "unseen_feature",
        "unseen_label",
    )
    assert [shares[name] for name in finding_names] == pytest.approx(
        [
            sum(map(bool, column)) / len(validation_rows)
            for column in list(zip(*validation_rows))[3:]
        ]
    )


def test_text_features_are_compared_exactly_and_per_column(spark):
    schema = f"id int, subset string, category long, {' string, '.join(TEXT_FEATURES)} string, amount double"
    rows = [
        (1, "train", 5, "01", "", "MISSING", "a", 0.0),
        (2, "train", 6, "01", "", "MISSING", "a", 0.0),
        (3, "validation", 5, "01", "", "MISSING", "a", -0.0),
        (4, "validation", 7, "1", "a", "MISSING", "A", 0.0),
    ]
    assert values(audit_split(frame(spark, schema, rows), (*TEXT_FEATURES, "amount")))[
        2:
    ] == [
        (3, 5, "validation", 2, 2, 1, [], False),
        (
            4,
            7,
            "validation",
            0,
            0,
            0,
            ["account_number", "normalized", "category_raw"],
            True,
        ),
    ]
