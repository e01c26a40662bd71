"""Detect likely errors in manual labels using confident learning (Northcutt et al., 2021).

A classifier's confidence varies by class, so disagreement with a label is weak evidence on its own. Each class gets a
threshold: its mean predicted probability over the examples labelled with it. An example's *likely class* is the most
probable class that meets its threshold. If no class does, the example has no likely class and is not flagged.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from hearthbook.learning.classifier import MAX_CLASSES
from hearthbook.operators.examples import LABEL
from hearthbook.operators.rows import create_small_df, require_columns
from hearthbook.workspace import collect_bounded, materialize

SCORE_COLUMNS = ("id", LABEL, "class_id", "probability")

# Sum probabilities as integers scaled by 1e9 so that thresholds do not depend on row order.
_SCALED_PROBABILITY_EXPR = "floor(probability * 1e9)"
_LABEL_STATS_SCHEMA = f"struct<{LABEL} bigint, example_count bigint, threshold bigint>"


@dataclass(frozen=True)
class LabelNoise:
    """An estimate of the noise in manual labels, based on predicted class probabilities.

    Attributes:
        labels: Each label's `example_count` and `threshold`, in at most `MAX_CLASSES` rows.
        confident: The examples that have a `likely_class`, with the probabilities of that class and of their label.
    """

    labels: DataFrame
    confident: DataFrame

    @classmethod
    def estimate(cls, scores_df: DataFrame) -> "LabelNoise":
        """Estimate label noise from out-of-sample scores, given as one row of `SCORE_COLUMNS` per example and class.

        Missing classes have probability 0, duplicates use the highest probability, and rows with nulls are ignored.
        A class is never the likely class if it has zero probability on all examples labelled with it. Ties are broken
        in favor of the example's label, then the lowest class ID.

        `scores_df` is scanned twice. It is only grouped by example, so a frequent class does not cause skew.
        """
        require_columns(scores_df, SCORE_COLUMNS)
        scores_df = scores_df.select(*SCORE_COLUMNS).dropna()
        label_prob_expr = (
            f"coalesce(max(probability) FILTER (WHERE class_id = {LABEL}), 0)"
        )
        ceil_mean_expr = f"(sum(CAST({_SCALED_PROBABILITY_EXPR} AS decimal(20))) + count(*) - 1) div count(*)"
        label_stats_df = (
            scores_df.groupBy("id", LABEL)
            .agg(F.expr(f"{label_prob_expr} AS probability"))
            .groupBy(LABEL)
            .agg(
                F.expr("count(*) AS example_count"),
                F.expr(f"{ceil_mean_expr} AS threshold"),
            )
        )
        label_stats_rows = collect_bounded(label_stats_df, MAX_CLASSES, "classes")
        labels_df = create_small_df(
            scores_df.sparkSession,
            map(Row.asDict, label_stats_rows),
            _LABEL_STATS_SCHEMA,
        )

        thresholds_df = labels_df.filter("threshold > 0").selectExpr(
            f"{LABEL} AS class_id", "threshold"
        )
        sort_key = f"struct(-probability AS negated, class_id != {LABEL}, class_id)"
        confident_df = (
            scores_df.join(F.broadcast(thresholds_df), "class_id", "left")
            .withColumn(
                "is_reached", F.expr(f"{_SCALED_PROBABILITY_EXPR} >= threshold")
            )
            .filter(f"is_reached OR class_id = {LABEL}")
            .groupBy("id", LABEL)
            .agg(
                F.expr(f"{label_prob_expr} AS label_probability"),
                F.expr(f"min({sort_key}) FILTER (WHERE is_reached) AS best"),
            )
            .filter("best IS NOT NULL")
            .selectExpr(
                "* EXCEPT (best)",
                "best.class_id AS likely_class",
                "-best.negated AS likely_probability",
            )
        )
        return cls(labels_df, materialize(confident_df))

    def suspects(self) -> DataFrame:
        """Return the examples whose likely class is more probable than their label, with the difference as `margin`."""
        return self.confident.withColumn(
            "margin", F.expr("likely_probability - label_probability")
        ).filter("margin > 0")

    def matrix(self) -> DataFrame:
        """Return `confident_count`, its `share` within the label, and `estimated_count` per label and likely class.

        The estimate extrapolates the share to all examples with the label, including those without a likely class.
        """
        counts_df = self.confident.groupBy(LABEL, "likely_class").agg(
            F.expr("count(*) AS confident_count")
        )
        share = F.col("confident_count") / F.sum("confident_count").over(
            Window.partitionBy(LABEL)
        )
        shares_df = counts_df.withColumn("share", share).join(
            F.broadcast(self.labels), LABEL
        )
        return shares_df.selectExpr(
            *counts_df.columns, "share", "share * example_count AS estimated_count"
        )
