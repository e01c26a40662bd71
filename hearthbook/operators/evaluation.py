"""Evaluation of predictions against manual labels.

Metrics are computed from cases: rows with an `id`, a `true_class`, a `predicted_class` (null if the prediction
was withheld) and its `proba`. Summaries are derived from case counts per pair of true and predicted class.
"""

from collections.abc import Sequence
from fractions import Fraction
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthbook.functions.dates import format_month
from hearthbook.operators.predictions import get_most_probable_class
from hearthbook.operators.ranking import exact_quantiles, with_row_number, get_top_rows
from hearthbook.workspace import materialize

MIN_PROBABILITY = 0.5
HIGH_PRECISION = Fraction("0.85")
NEAR_PERFECT_PRECISION = Fraction("0.999")
QUARTILES = (Fraction(1, 4), Fraction(1, 2), Fraction(3, 4))

_METRIC_COLUMNS = ("precision_score", "recall_score", "f1_score")
_CASE_COUNT_EXPRS = (
    "count(*) AS case_count",
    "count(predicted_class) AS predicted_count",
    "count_if(predicted_class = true_class) AS correct_count",
)
_HAS_PREDICTION = "predicted_class IS NOT NULL"
_IS_MISCLASSIFIED = "predicted_class != true_class"


def build_scored_cases(
    ledger: DataFrame,
    scores: DataFrame,
    categories: DataFrame,
    min_probability: float = MIN_PROBABILITY,
) -> DataFrame:
    """Join labelled ledger rows to their most probable class, withholding predictions below `min_probability`."""
    labelled = ledger.join(
        categories.selectExpr("id AS category"), "category", "left_semi"
    )
    return labelled.join(get_most_probable_class(scores), "id").selectExpr(
        "id",
        "description",
        "account_number",
        "charged_amount",
        "processed_date",
        "category AS true_class",
        f"IF(model_probability >= {min_probability}D, model_class, NULL) AS predicted_class",
        "model_probability AS proba",
    )


def compute_overall_coverage(cases: DataFrame) -> DataFrame:
    """Return a single row with the percentage of cases that have a prediction."""
    return _with_coverage(cases.selectExpr(*_CASE_COUNT_EXPRS))


def compute_monthly_coverage(cases: DataFrame) -> DataFrame:
    """Compute prediction coverage per month of `processed_date`, plus a total row with the period 'all'."""
    monthly_counts = cases.groupBy(format_month("processed_date").alias("period")).agg(
        *map(F.expr, _CASE_COUNT_EXPRS)
    )
    total_exprs = [
        f"coalesce(sum({name}), 0) AS {name}"
        for name in monthly_counts.columns
        if name != "period"
    ]
    return _with_coverage(
        monthly_counts.unionByName(
            monthly_counts.selectExpr("'all' AS period", *total_exprs)
        )
    )


def _with_coverage(counts: DataFrame) -> DataFrame:
    coverage = counts.selectExpr(
        "*", "try_divide(100 * predicted_count, case_count) AS coverage_pct"
    )
    return coverage.selectExpr("*", "int(rint(coverage_pct)) AS rounded_pct")


def compute_confusion_counts(cases: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute `case_count` for each observed pair of true and predicted class."""
    return (
        cases.filter(_HAS_PREDICTION)
        .groupBy(*by, "true_class", "predicted_class")
        .agg(F.expr("count(*) AS case_count"))
    )


def compute_class_metrics(cases: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute `support`, `predicted` and `correct` counts, precision, recall and F1 per true or predicted class."""
    return (
        compute_confusion_counts(cases, by)
        .selectExpr(
            *by,
            """stack(2,
                true_class, case_count, 0L, IF(true_class = predicted_class, case_count, 0L),
                predicted_class, 0L, case_count, 0L
            ) AS (class_id, support, predicted, correct)""",
        )
        .groupBy(*by, "class_id")
        .agg(
            *[
                F.expr(f"sum({name}) AS {name}")
                for name in ("support", "predicted", "correct")
            ]
        )
        .selectExpr(
            "*",
            "coalesce(try_divide(correct, predicted), 0) AS precision_score",
            "coalesce(try_divide(correct, support), 0) AS recall_score",
            "2 * correct / (support + predicted) AS f1_score",
        )
    )


def classification_report(cases: DataFrame) -> DataFrame:
    """Return precision, recall and F1 per class, followed by 'accuracy', 'macro avg' and 'weighted avg' rows."""
    class_metrics = compute_class_metrics(cases)
    summaries = {
        "accuracy": ["sum(correct) / sum(support)"] * len(_METRIC_COLUMNS),
        "macro avg": [f"avg({metric})" for metric in _METRIC_COLUMNS],
        "weighted avg": [
            f"sum({metric} * support) / sum(support)" for metric in _METRIC_COLUMNS
        ],
    }
    summary_structs = ", ".join(
        f"struct('{label}', {', '.join(exprs)}, sum(support))"
        for label, exprs in summaries.items()
    )
    overall = class_metrics.selectExpr(
        f"IF(count(*) > 0, array({summary_structs}), NULL) AS lines"
    ).select(F.inline("lines"))
    return class_metrics.selectExpr(
        "string(class_id) AS label", *_METRIC_COLUMNS, "support"
    ).union(overall)


def compute_overall_metrics(cases: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute `case_count`, `accuracy`, `macro_f1` and `weighted_f1` per group, over cases with a prediction."""
    return (
        compute_class_metrics(cases, by)
        .groupBy(*by)
        .agg(
            F.expr("sum(support) AS case_count"),
            F.expr("sum(correct) / sum(support) AS accuracy"),
            F.expr("avg(f1_score) AS macro_f1"),
            # Round off floating-point error so that groups with identical cases tie regardless of summation order.
            F.expr("round(sum(f1_score * support) / sum(support), 12) AS weighted_f1"),
        )
    )


def with_class_names(df: DataFrame, categories: DataFrame) -> DataFrame:
    """Add `true_name` and `predicted_name`, which are null for unknown classes."""
    for prefix in ("true", "predicted"):
        class_names = categories.selectExpr(
            f"id AS {prefix}_class", f"category AS {prefix}_name"
        )
        df = df.join(class_names, f"{prefix}_class", "left").select(
            *df.columns, f"{prefix}_name"
        )
    return df


def confusion_matrix(cases: DataFrame, categories: DataFrame) -> DataFrame:
    """Return class names and `case_count` for every ordered pair of observed classes, including zero counts."""
    counts = materialize(compute_confusion_counts(cases))
    # Explode one array of classes into all pairs. The size depends on the number of categories, not of cases.
    zero_counts = (
        counts.selectExpr(
            "array_union(collect_set(true_class), collect_set(predicted_class)) AS classes"
        )
        .selectExpr("classes", "explode(classes) AS true_class")
        .selectExpr(
            "true_class", "explode(classes) AS predicted_class", "0L AS case_count"
        )
    )
    matrix = (
        counts.unionByName(zero_counts)
        .groupBy("true_class", "predicted_class")
        .agg(F.expr("sum(case_count) case_count"))
    )
    named_matrix = with_class_names(matrix, categories)
    return named_matrix.select(
        "true_class", "predicted_class", "true_name", "predicted_name", "case_count"
    )


def find_confused_pairs(cases: DataFrame) -> DataFrame:
    """Return class pairs confused in either direction, with the errors as a share of the pair's combined support."""
    counts = materialize(compute_confusion_counts(cases))
    support = counts.groupBy("true_class").agg(F.sum("case_count"))
    return (
        counts.groupBy(
            F.expr("least(true_class, predicted_class) AS class_a"),
            F.expr("greatest(true_class, predicted_class) AS class_b"),
        )
        .agg(
            F.expr("sum(IF(true_class < predicted_class, case_count, 0)) AS a_as_b"),
            F.expr("sum(IF(true_class > predicted_class, case_count, 0)) AS b_as_a"),
        )
        .filter("a_as_b + b_as_a > 0")
        .join(support.toDF("class_a", "support_a"), "class_a", "left")
        .join(support.toDF("class_b", "support_b"), "class_b", "left")
        .selectExpr(
            "class_a",
            "class_b",
            "a_as_b",
            "b_as_a",
            "(a_as_b + b_as_a) / (coalesce(support_a, 0) + coalesce(support_b, 0)) AS confusion_rate",
        )
    )


def rank_errors(cases: DataFrame, categories: DataFrame) -> DataFrame:
    """Return misclassified cases with class names, ranked in `place` by descending confidence."""
    return with_class_names(
        with_row_number(
            cases.filter(_IS_MISCLASSIFIED), "place", [F.desc("proba"), "id"]
        ),
        categories,
    )


def filter_errors_by_class(cases: DataFrame, classes: Sequence[int]) -> DataFrame:
    """Return misclassified cases whose true or predicted class is in `classes`."""
    return cases.filter(_IS_MISCLASSIFIED).filter(
        F.col("true_class").isin(*classes) | F.col("predicted_class").isin(*classes)
    )


def compute_high_precision_coverage(
    cases: DataFrame, threshold: Fraction = HIGH_PRECISION
) -> DataFrame:
    """Compute coverage for each class with precision above `threshold`, plus a total row with a null class.

    `covered_pct` is relative to all cases, including those whose prediction was withheld.
    """
    is_precise = f"class_id IS NOT NULL AND {_precision_condition('>', threshold)}"
    class_counts = _count_predictions_per_class(cases).selectExpr(
        "*", f"{is_precise} AS is_precise"
    )
    # Collect the per-class structs and a trailing total into a single row, which also holds the overall case count.
    report_rows_expr = """
        array_append(
            collect_list(IF(is_precise, struct(class_id, predicted, correct), NULL)),
            struct(
                bigint(NULL) AS class_id,
                coalesce(sum(IF(is_precise, predicted, 0)), 0) AS predicted,
                sum(IF(is_precise, correct, 0)) AS correct
            )
        )
    """
    return (
        class_counts.selectExpr(
            "sum(predicted) AS case_count", f"{report_rows_expr} AS lines"
        )
        .select("case_count", F.inline("lines"))
        .selectExpr(
            "class_id",
            "predicted AS predicted_count",
            "try_divide(correct, predicted) AS precision_score",
            "try_divide(100 * predicted, case_count) AS covered_pct",
        )
    )


def filter_errors_by_precision(
    cases: DataFrame,
    low: Fraction = HIGH_PRECISION,
    high: Fraction = NEAR_PERFECT_PRECISION,
) -> DataFrame:
    """Return misclassified cases whose true class has a precision strictly between `low` and `high`."""
    predictions = _materialize_predictions(cases)
    class_precisions = (
        _count_predictions_per_class(predictions)
        .filter(
            f"{_precision_condition('>', low)} AND {_precision_condition('<', high)}"
        )
        .selectExpr("class_id AS true_class", "correct / predicted AS class_precision")
    )
    # Safe to broadcast: any class with correct predictions is a true class, so there is at most one row per category.
    errors = predictions.filter(_IS_MISCLASSIFIED).join(
        F.broadcast(class_precisions), "true_class"
    )
    return errors.select(*predictions.columns, "class_precision")


def _materialize_predictions(cases: DataFrame) -> DataFrame:
    """Materialize the cases that have a prediction, to avoid recomputing the upstream join on each use."""
    return materialize(
        cases.filter(_HAS_PREDICTION).select(
            "id", "description", "true_class", "predicted_class", "proba"
        )
    )


def _count_predictions_per_class(cases: DataFrame) -> DataFrame:
    return cases.groupBy(F.expr("predicted_class AS class_id")).agg(
        F.expr("count(*) AS predicted"),
        F.expr("count_if(predicted_class = true_class) AS correct"),
    )


def _precision_condition(comparison: str, bound: Fraction) -> str:
    """Build a SQL predicate in integer arithmetic, so a precision equal to `bound` is neither above nor below it."""
    return f"correct * {bound.denominator} {comparison} predicted * {bound.numerator}"


def get_confidence_extremes(
    cases: DataFrame, n_most: int = 10, n_least: int = 40, n_least_errors: int = 30
) -> DataFrame:
    """Return the most and least confident predictions and the least confident errors, each ranked in `place`."""
    predictions = _materialize_predictions(cases)
    rankings = {
        "most_confident": get_top_rows(predictions, n_most, [F.desc("proba"), "id"]),
        "least_confident": get_top_rows(predictions, n_least, ["proba", "id"]),
        "least_confident_errors": get_top_rows(
            predictions.filter(_IS_MISCLASSIFIED), n_least_errors, ["proba", "id"]
        ),
    }
    tagged_dfs = [
        df.selectExpr(f"'{name}' AS list_name", "place", *predictions.columns)
        for name, df in rankings.items()
    ]
    return reduce(DataFrame.unionByName, tagged_dfs)


def compute_segment_performance(cases: DataFrame) -> DataFrame:
    """Compute macro F1 per billing weekday and exact amount quartile."""
    select_exprs = (
        "weekday(processed_date) AS weekday",
        "charged_amount",
        "true_class",
        "predicted_class",
    )
    predictions = materialize(cases.filter(_HAS_PREDICTION).selectExpr(*select_exprs))
    bin_edges = exact_quantiles(predictions, "charged_amount", QUARTILES)
    amount_bin = " + ".join(
        ["0", *[f"int(charged_amount > {edge!r}D)" for edge in bin_edges]]
    )
    segments = compute_overall_metrics(
        predictions.selectExpr("*", f"{amount_bin} AS amount_bin"),
        ["weekday", "amount_bin"],
    )
    return segments.select("weekday", "amount_bin", "case_count", "macro_f1")


def build_indexed_outcomes(cases: DataFrame) -> DataFrame:
    """Mark each case as 'correct', 'wrong' or 'withheld' and add a contiguous, zero-based `row_index` ordered by id."""
    return with_row_number(
        cases.select("id", "true_class", "predicted_class"), "number", ["id"]
    ).selectExpr(
        "id",
        "number - 1 AS row_index",
        "true_class",
        "predicted_class",
        f"CASE WHEN {_IS_MISCLASSIFIED} THEN 'wrong' WHEN {_HAS_PREDICTION} THEN 'correct' ELSE 'withheld' END AS outcome",
    )
