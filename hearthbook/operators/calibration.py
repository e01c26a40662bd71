"""Per-class calibration and ranking metrics for a classifier's predicted probabilities."""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthbook.operators.evaluation import HIGH_PRECISION
from hearthbook.operators.ranking import with_cumulative_sums
from hearthbook.workspace import materialize


def evaluate_probabilities(
    ledger: DataFrame,
    scores: DataFrame,
    categories: DataFrame,
    precision: Fraction = HIGH_PRECISION,
) -> DataFrame:
    """Compute each class's Brier score, ROC AUC and lowest `threshold` at which precision exceeds `precision`.

    A case is a labelled ledger row with at least one score. It counts towards every class, with probability 0 for
    classes it has no score for. These zeros are derived from the totals rather than generated as rows.
    """
    labelled = ledger.join(
        categories.selectExpr("id AS category"), "category", "left_semi"
    )
    scored = materialize(
        scores.join(
            labelled.selectExpr("id AS transaction_id", "category"), "transaction_id"
        ).drop("scored_at")
    )
    counts_by_probability = (
        scored.filter("probability > 0")
        .groupBy("class_id", "probability")
        .agg(
            F.expr("count_if(class_id = category) AS hits"),
            F.expr("count_if(class_id != category) AS misses"),
        )
    )
    # Sort by descending probability so the cumulative sums count the cases at or above each threshold.
    cumulative = with_cumulative_sums(
        counts_by_probability, ["hits", "misses"], [F.desc("probability")], ["class_id"]
    )
    is_precise = f"{precision.denominator} * hits_so_far > {precision.numerator} * (hits_so_far + misses_so_far)"
    nonzero_stats = cumulative.groupBy("class_id").agg(
        F.expr("sum(hits) AS hits"),
        F.expr("sum(misses) AS misses"),
        F.expr("sum((hits + misses) * probability) AS expected_count"),
        F.expr(
            "sum(hits * pow(1 - probability, 2) + misses * pow(probability, 2)) AS squares"
        ),
        F.expr("sum(misses * (hits_so_far - hits / 2)) AS won_pairs"),
        F.expr(f"min(probability) FILTER (WHERE {is_precise}) AS threshold"),
        F.expr(
            f"max(hits_so_far + misses_so_far) FILTER (WHERE {is_precise}) AS trusted_count"
        ),
    )
    zero_score_concordance = "(negative_count - misses) * ((hits + positive_count) / 2)"
    return (
        _count_cases_per_class(scored)
        .join(nonzero_stats, "class_id", "left")
        .fillna(0, [name for name in nonzero_stats.columns if name != "threshold"])
        .selectExpr(
            "class_id",
            "positive_count",
            "expected_count",
            "(squares + (positive_count - hits)) / (positive_count + negative_count) AS brier_score",
            f"try_divide(won_pairs + {zero_score_concordance}, double(positive_count) * negative_count) AS roc_auc",
            "threshold",
            "trusted_count",
        )
    )


def _count_cases_per_class(scored: DataFrame) -> DataFrame:
    """Count positive and negative cases for each class that appears as a true label or has a score."""
    positives = scored.groupBy(F.col("category").alias("class_id")).agg(
        F.expr("count(DISTINCT transaction_id) AS cases")
    )
    classes = positives.unionByName(scored.selectExpr("class_id", "0L AS cases"))
    totals = materialize(
        classes.groupBy("class_id").agg(F.expr("sum(cases) AS positive_count"))
    )
    case_count = totals.select(F.sum("positive_count")).scalar()
    return totals.withColumn("negative_count", case_count - F.col("positive_count"))
