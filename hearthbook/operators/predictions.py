"""From a classifier's answer to the final prediction: class rules correct it, and unreliable classes are withheld."""

from collections.abc import Mapping, Sequence
from functools import reduce
from itertools import product, starmap

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hearthbook.config import Scoring
from hearthbook.functions.dates import format_month
from hearthbook.functions.money import to_cents
from hearthbook.operators.mart import NON_EXPENSE_CATEGORIES
from hearthbook.operators.rules import (
    RULE_SCHEMA,
    RuleMatcher,
    RuleBook,
    first_matching_rule,
    term_equals_text,
    text_in_term,
)
from hearthbook.schemas import BOOLEAN, DOUBLE, LONG, STRING, make_struct
from hearthbook.workspace import materialize

# Class rule sets in the order in which they are tried, each with the feature that it looks at and how.
RuleCascade = Mapping[str, tuple[str, RuleMatcher]]

RULE_CASCADE: RuleCascade = {
    "raw_class": ("category_raw", term_equals_text),
    "type_class": ("type", term_equals_text),
    "name_class": ("normalized", text_in_term),
}

UNCATEGORIZED = "Uncategorized"

PREDICTIONS_SCHEMA = make_struct(
    id=STRING,
    features=STRING,
    model_class=LONG,
    model_probability=DOUBLE,
    rule_matched=BOOLEAN,
    rule_class=LONG,
    predicted_category=LONG,
    proba=DOUBLE,
    overruled=BOOLEAN,
)


def get_most_probable_class(scores: DataFrame) -> DataFrame:
    """`model_class` and `model_probability` per transaction `id`, from one score per class (ties: the lowest class)."""
    best = F.expr("min(struct(-probability, class_id, probability)) AS best")
    return (
        scores.groupBy("transaction_id")
        .agg(best)
        .selectExpr(
            "transaction_id AS id",
            "best.class_id AS model_class",
            "best.probability AS model_probability",
        )
    )


def get_top_classes(
    scores: DataFrame, categories: DataFrame, count: int = 5
) -> DataFrame:
    """The `count` most probable classes of each scored transaction, with their names."""
    place = F.row_number().over(
        Window.partitionBy("transaction_id").orderBy(F.desc("probability"), "class_id")
    )
    return (
        scores.withColumn("place", place)
        .filter(f"place <= {count}")
        .join(
            categories.selectExpr("id AS class_id", "category AS category_name"),
            "class_id",
            "left",
        )
        .select("transaction_id", "place", "class_id", "category_name", "probability")
    )


def with_matching_rule(
    rows: DataFrame, rules: RuleBook, cascade: RuleCascade = RULE_CASCADE
) -> DataFrame:
    """Add the `rule_set`, `rule_id` and `rule_class` of the first class rule that matches a row's features.

    All three are null without a match. A rule whose class is null still decides: it says to give no category.
    """
    matches = [
        first_matching_rule(rules.of(rule_set), feature, match)
        for rule_set, (feature, match) in cascade.items()
        if feature in rows.columns
    ]
    deciding = F.coalesce(*matches, F.lit(None).cast(RULE_SCHEMA))
    return rows.withColumn("_rule", deciding).selectExpr(
        "* EXCEPT (_rule)",
        "_rule.rule_set",
        "_rule.rule_id",
        "_rule.category_id AS rule_class",
    )


def fuse_with_rules(scored: DataFrame, rules: RuleBook) -> DataFrame:
    """Add `fused_class`, its confidence `proba`, and whether a rule `changed` the model's answer.

    A rule that contradicts the model wins with certainty. One that agrees leaves the model's probability alone.
    """
    return (
        with_matching_rule(scored, rules)
        .selectExpr(
            "*",
            "rule_id IS NOT NULL AS rule_matched",
            "rule_id IS NOT NULL AND rule_class IS DISTINCT FROM model_class AS changed",
        )
        .selectExpr(
            "*",
            "IF(changed, rule_class, model_class) AS fused_class",
            "IF(changed, 1D, model_probability) AS proba",
        )
    )


def finalize_predictions(
    scored: DataFrame, rules: RuleBook, scoring: Scoring = Scoring()
) -> DataFrame:
    """Rows with features and a model's answer, in the form of `PREDICTIONS`.

    An uncertain prediction of a withheld class is `overruled` and gives no category. A negative probability
    fails the action that computes it, so that nothing of such a batch is stored.
    """
    checked = F.expr(
        "IF(model_probability < 0, raise_error(concat('negative probability for id ', id)), model_probability)"
    )
    return _apply_scoring_policy(
        scored.withColumn("model_probability", checked), rules, scoring
    ).select(PREDICTIONS_SCHEMA.names)


def _apply_scoring_policy(
    scored: DataFrame, rules: RuleBook, scoring: Scoring
) -> DataFrame:
    return (
        fuse_with_rules(scored, rules if scoring.use_rules else RuleBook([]))
        .withColumn(
            "overruled",
            F.expr("proba < 1") & F.col("fused_class").isin(*scoring.withheld_classes),
        )
        .withColumn("predicted_category", F.expr("IF(overruled, NULL, fused_class)"))
    )


def run_scoring_ablation(
    scored: DataFrame, rules: RuleBook, scoring: Scoring = Scoring()
) -> DataFrame:
    """What the rules and the withholding gain and lose against the model alone, with each switched on and off.

    `scored` has features, a model's answer and the true `category`. There is a row per setting and `true_class`, and
    one with a null class for all. Rows that no setting can tell apart are counted first and decided once.
    """
    deciding = [feature for feature, _ in RULE_CASCADE.values()]
    certainty = F.expr("IF(model_probability < 1, 0D, 1D) AS model_probability")
    kinds = materialize(
        scored.groupBy(
            *deciding, "model_class", certainty, F.expr("category AS true_class")
        ).count()
    )
    is_right = "predicted_category <=> true_class"
    was_right = "model_class = true_class"
    counted = {
        "case_count": "true",
        "predicted_count": "predicted_category IS NOT NULL",
        "correct_count": is_right,
        "gained_count": f"{is_right} AND NOT {was_right}",
        "lost_count": f"NOT {is_right} AND {was_right}",
    }

    def under(use_rules: bool, withhold: bool) -> DataFrame:
        decided = _apply_scoring_policy(
            kinds,
            rules,
            Scoring(use_rules, scoring.withheld_classes if withhold else ()),
        )
        sums = [
            F.expr(f"sum(IF({condition}, count, 0)) AS {name}")
            for name, condition in counted.items()
        ]
        classes = decided.groupBy("true_class").agg(*sums)
        overall = classes.selectExpr(
            *[f"coalesce(sum({name}), 0) AS {name}" for name in counted]
        )
        lines = classes.unionByName(overall, allowMissingColumns=True)
        return lines.select(
            F.lit(use_rules).alias("use_rules"), F.lit(withhold).alias("withhold"), "*"
        )

    outcomes = reduce(
        DataFrame.unionByName, starmap(under, product((True, False), repeat=2))
    )
    return outcomes.withColumn(
        "accuracy", F.try_divide("correct_count", "predicted_count")
    )


def count_rule_hits(
    decided: DataFrame, rule_table: DataFrame, categories: DataFrame
) -> DataFrame:
    """Per class rule, how many of the rows it decides and how often it agrees with their hand labels."""
    hits = (
        decided.groupBy("rule_id", "category")
        .count()
        .join(
            categories.selectExpr("id AS category", "id AS label"), "category", "left"
        )
    )
    return (
        rule_table.filter(F.col("rule_set").isin(*RULE_CASCADE))
        .join(hits, "rule_id", "left")
        .groupBy("rule_id", "rule_set", "term", "category_id")
        .agg(
            F.expr("coalesce(sum(count), 0) AS hit_count"),
            F.expr("sum(IF(label IS NULL, 0, count)) AS labelled_count"),
            F.expr("sum(IF(label = category_id, count, 0)) AS agree_count"),
        )
        .selectExpr(
            "*",
            "nvl2(category_id, try_divide(agree_count, labelled_count), NULL) AS agreement",
        )
    )


def with_best_category(
    ledger: DataFrame,
    predictions: DataFrame,
    categories: DataFrame,
    also: Sequence[str] = (),
) -> DataFrame:
    """Add `category_id`: the hand label if it is a known category, else the prediction, which `is_predicted` marks.

    The columns `also` are taken over from the prediction.
    """
    return (
        ledger.join(
            categories.selectExpr("id AS category", "id AS label"), "category", "left"
        )
        .join(predictions.select("id", "predicted_category", *also), "id", "left")
        .selectExpr(
            *ledger.columns,
            "coalesce(label, predicted_category) AS category_id",
            "label IS NULL AND predicted_category IS NOT NULL AS is_predicted",
            *also,
        )
    )


def get_unlabelled_rows(ledger: DataFrame, categories: DataFrame) -> DataFrame:
    """The rows that need a prediction, because their hand label is missing or is no known category."""
    return ledger.join(categories.selectExpr("id AS category"), "category", "left_anti")


def aggregate_monthly_spending(
    categorized: DataFrame, accounts: DataFrame
) -> DataFrame:
    """Purchases per household, month and best category, with the part that rests on predictions."""
    is_spending = F.isnull("category_id") | ~F.col("category_id").isin(
        *NON_EXPENSE_CATEGORIES
    )
    per_account = (
        categorized.filter("charged_amount < 0")
        .filter(is_spending)
        .groupBy(
            "account_number",
            format_month("date").alias("yearmonth"),
            "category_id",
            "is_predicted",
        )
        .agg(
            F.count("*").alias("purchases"),
            F.sum(to_cents("charged_amount")).alias("cents"),
        )
    )
    return (
        per_account.join(accounts, "account_number", "left")
        .groupBy("household_id", "yearmonth", "category_id")
        .agg(
            F.expr("sum(purchases) AS transaction_count"),
            F.expr("-sum(cents) / 100 AS spent"),
            F.expr("sum(IF(is_predicted, purchases, 0)) AS predicted_count"),
            F.expr("-sum(IF(is_predicted, cents, 0)) / 100 AS predicted_spent"),
        )
    )


def to_clean_transactions(
    categorized: DataFrame,
    categories: DataFrame,
    kinds: DataFrame,
    name_all: bool = True,
    also: Sequence[str] = (),
) -> DataFrame:
    """Ledger rows with their best category as the mart's input, in which both spending and income are positive.

    A row is 'income' or an 'expense' as its category's kind says, so money coming back in an expense category is a
    refund and lowers that category's expenses. Without such a kind, the direction of the money decides. Budget reports
    leave out rows without a category name, so with `name_all` those get a stand-in. The columns `also` are kept.
    """
    known_kinds = kinds.filter("kind IN ('income', 'expense')")
    described = categories.selectExpr("id AS category_id", "category AS name").join(
        known_kinds, "category_id", "full"
    )
    kind = "coalesce(kind, IF(charged_amount > 0, 'income', 'expense'))"
    stand_in = (
        f"coalesce(concat('Category ', category_id), '{UNCATEGORIZED}')"
        if name_all
        else "NULL"
    )
    # One row per category, and the category list has a fixed size.
    return categorized.join(F.broadcast(described), "category_id", "left").selectExpr(
        "id AS transaction_id",
        "date",
        "account_number",
        "description",
        f"IF({kind} = 'expense', 0 - charged_amount, charged_amount) AS charged",
        f"{kind} AS transaction_type",
        "category_id",
        f"coalesce(name, {stand_in}) AS category",
        "current_timestamp() AS loaded_at",
        "category_id IS NOT NULL AND NOT is_predicted AS hand_labelled",
        *also,
    )
