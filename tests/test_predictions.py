import pytest

from hearthbook.config import Scoring
from hearthbook.operators import evaluation, predictions
from hearthbook.operators.rules import Rule, RuleBook
from hearthbook.plans.scoring import store_outside_predictions
from hearthbook.queries.predictions import spend_with_predicted_categories
from hearthbook.schemas import CATEGORIES as CATEGORY_SCHEMA
from hearthbook.schemas import LEDGER, MODEL_SCORES
from tests.builders import CATEGORIES, HOUSEHOLDS, ledger_row, rules, score
from tests.support import frame, values

CASES_SCHEMA = "id string, true_class bigint, predicted_class bigint, proba double"


def make_rule_book(**rule_sets):
    return RuleBook(Rule(**row) for row in rules(**rule_sets))


def test_type_rules_override_model_when_other_rule_features_are_missing(spark):
    rule_book = make_rule_book(
        raw_class=[("Rock", 1)], type_class=[("Car service", 23), ("Rock climbing", 6)]
    )
    rows = [
        (business_type, 10, 0.6)
        for business_type in ("Rock", "Car service", "Rock climbing")
    ]
    scored_df = frame(
        spark, "type string, model_class long, model_probability double", rows
    )
    fused = values(
        predictions.fuse_with_rules(scored_df, rule_book),
        "type",
        "fused_class",
        "proba",
    )
    assert fused == [("Car service", 23, 1), ("Rock", 10, 0.6), ("Rock climbing", 6, 1)]


def test_finalize_predictions_combines_rules_and_withheld_classes(spark):
    rule_book = make_rule_book(name_class=[("cash point", 10), ("transfer", None)])
    expected = [
        ("", 20, 0.9, 10, 1.0, False),
        ("bakery", 10, 0.9, None, 0.9, True),
        ("bakery", 10, 1.0, 10, 1.0, False),
        ("cash", 10, 0.9, None, 0.9, True),
        ("cash point 7", 20, 0.9, 20, 0.9, False),
        ("transfer", 20, 0.9, None, 1.0, False),
    ]
    scored_df = frame(
        spark,
        "id string, model_class long, model_probability double",
        [row[:3] for row in expected],
    )
    final_df = predictions.finalize_predictions(
        scored_df.selectExpr("*", "id AS normalized", "'{}' AS features"), rule_book
    )
    assert (
        values(final_df, *scored_df.columns, "predicted_category", "proba", "overruled")
        == expected
    )


@pytest.mark.parametrize(
    ("scoring", "expected"),
    [
        (Scoring(), [("bakery", None), ("cash", 5)]),
        (Scoring(use_rules=False), [("bakery", None), ("cash", 20)]),
        (
            Scoring(use_rules=False, withheld_classes=[20]),
            [("bakery", 10), ("cash", None)],
        ),
    ],
)
def test_rules_and_withheld_classes_respect_scoring_config(spark, scoring, expected):
    scored_df = frame(
        spark, "id string, model_class long", [("bakery", 10), ("cash", 20)]
    )
    scored_df = scored_df.selectExpr(
        "*", "0.9D AS model_probability", "id AS normalized", "'{}' AS features"
    )
    final_df = predictions.finalize_predictions(
        scored_df, make_rule_book(name_class=[("cash point", 5)]), scoring
    )
    assert values(final_df, "id", "predicted_category") == expected


def test_spend_uses_prediction_only_when_manual_label_is_missing(spark, make_warehouse):
    # Fields: id, merchant, amount, manual label, class predicted by the external model.
    purchases = [
        ("labelled", "grocer", -1.0, 20, 17),
        ("predicted", "grocer", -2.0, None, 20),
        ("unknown label", "grocer", -4.0, 0, 20),
        ("ruled", "pumps", -8.0, None, 20),
        ("withheld", "grocer", -16.0, None, 10),
        ("investment", "grocer", -32.0, 41, 20),
        ("refund", "grocer", 64.0, 20, 20),
    ]
    ledger = [
        ledger_row(id, merchant, charged_amount=amount, category=label)
        for id, merchant, amount, label, _ in purchases
    ]
    warehouse = make_warehouse(
        credit_transaction=[
            *ledger,
            ledger_row("unscored", on="2023-02-01", account_number="9"),
        ],
        model_scores=[score(id, model_class, 0.9) for id, *_, model_class in purchases],
        domain_rules=rules(name_class=[("pumps and more", 17)]),
        categories=CATEGORIES,
        household_accounts=HOUSEHOLDS,
    )
    assert values(spend_with_predicted_categories(spark, warehouse.sources.folder)) == [
        (None, "2023-02", None, 1, 10, 0, 0),
        (1, "2023-01", None, 1, 16, 0, 0),
        (1, "2023-01", 17, 1, 8, 1, 8),
        (1, "2023-01", 20, 3, 7, 2, 6),
    ]


def test_store_keeps_existing_predictions_and_rejects_batch_with_negative_probability(
    spark, make_warehouse
):
    warehouse = make_warehouse(credit_transaction=[ledger_row(id) for id in "abc"])
    store_outside_predictions(
        frame(spark, MODEL_SCORES, [score("a", 20, 0.9)]), warehouse
    )
    with pytest.raises(Exception, match="negative probability for id c"):
        store_outside_predictions(
            frame(spark, MODEL_SCORES, [score("b", 17, 0.9), score("c", 5, -0.1)]),
            warehouse,
        )
    store_outside_predictions(
        frame(spark, MODEL_SCORES, [score("a", 5, 0.9), score("b", 5, 0.9)]), warehouse
    )
    assert values(warehouse.predictions.read(), "id", "predicted_category") == [
        ("a", 20),
        ("b", 5),
    ]


def test_positive_amounts_are_classified_as_income_or_refund_by_category(spark):
    transactions = {
        "wage": (900.0, 1),
        "food": (-50.0, 20),
        "refund": (20.0, 0),
        "unknown": (5.0, None),
    }
    ledger_df = frame(
        spark,
        LEDGER,
        [
            ledger_row(id, charged_amount=a, category=c)
            for id, (a, c) in transactions.items()
        ],
    )
    categories_df = frame(spark, CATEGORY_SCHEMA, CATEGORIES)
    predictions_df = frame(
        spark, "id string, predicted_category long", [("refund", 20), ("food", 5)]
    )
    kinds_df = frame(
        spark, "category_id long, kind string", [(1, "income"), (20, "expense")]
    )
    categorized_df = predictions.with_best_category(
        ledger_df, predictions_df, categories_df
    )
    clean_df = predictions.to_clean_transactions(
        categorized_df, categories_df, kinds_df
    )
    assert values(
        clean_df,
        "transaction_id",
        "charged",
        "transaction_type",
        "category",
        "hand_labelled",
    ) == [
        ("food", 50, "expense", "Food shopping", True),
        ("refund", -20, "expense", "Food shopping", False),
        ("unknown", 5, "income", "Uncategorized", False),
        ("wage", 900, "income", "Wages", True),
    ]
    invalid_kinds_df = frame(spark, kinds_df.schema, [(1, None), (20, "Expense")])
    sign_fallback_df = predictions.to_clean_transactions(
        categorized_df, categories_df, invalid_kinds_df, name_all=False
    )
    assert values(
        sign_fallback_df,
        "transaction_id",
        "charged",
        "transaction_type",
        "category IS NULL",
    ) == [
        ("food", 50, "expense", False),
        ("refund", 20, "income", False),
        ("unknown", 5, "income", True),
        ("wage", 900, "income", False),
    ]


def test_precision_threshold_is_exclusive(spark):
    pairs = [(1, 1)] * 17 + [(2, 1)] * 3 + [(2, 2)] * 6 + [(1, 2), (1, None)]
    cases_df = frame(
        spark, CASES_SCHEMA, [(str(id), *pair, 0.9) for id, pair in enumerate(pairs)]
    )
    assert values(evaluation.compute_high_precision_coverage(cases_df)) == [
        (None, 7, 6 / 7, 25),
        (2, 7, 6 / 7, 25),
    ]


def test_coverage_rounds_half_to_even(spark):
    for predicted_count, expected_pct in ((1, 12), (3, 38)):
        cases_df = frame(
            spark,
            CASES_SCHEMA,
            [(str(id), 1, 1 if id < predicted_count else None, 0.5) for id in range(8)],
        )
        assert values(evaluation.compute_overall_coverage(cases_df), "rounded_pct") == [
            expected_pct
        ]
