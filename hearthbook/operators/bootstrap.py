"""Confidence intervals for classifier metrics, using a bucketed Poisson bootstrap (Chamandy et al., 2012).

Prediction errors are correlated within a merchant, so examples are resampled by *cluster*. Each cluster is hashed into
one of a fixed number of buckets, and each *replicate* gives every bucket a Poisson-distributed weight. Examples are
aggregated once, by bucket and class, so the cost of the replicates does not depend on the number of examples.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthbook.errors import ConfigError
from hearthbook.operators.rows import require_columns

# Limit on buckets * replicates, because the whole weight table is broadcast.
MAX_WEIGHTS = 2_000_000
# The CDF of Poisson(1), scaled to the range of an unsigned 32-bit integer.
POISSON_CDF_THRESHOLDS = [
    int(2**32 * prob)
    for prob in accumulate(1 / (math.e * math.factorial(n)) for n in range(12))
]

_COUNT_COLUMNS = ("support", "given", "correct")
_F1_EXPR = "try_divide(2 * correct, support + given)"
_CLASS_METRICS = {
    "precision": "try_divide(correct, given)",
    "recall": "try_divide(correct, support)",
    "f1": _F1_EXPR,
}
_OVERALL_METRICS = {
    "accuracy": "try_divide(sum(correct), sum(support))",
    "macro_f1": f"avg({_F1_EXPR})",
    "weighted_f1": f"try_divide(sum(support * {_F1_EXPR}), sum(support))",
}


@dataclass(frozen=True)
class Bootstrap:
    """Percentile bootstrap intervals for examples labeled with a `true_class`.

    Sampling is hash-based, so results do not depend on row order. Unlabeled examples are dropped, and a null prediction
    counts as incorrect. Replicates in which a metric is undefined, such as the precision of a class that is never
    predicted, are excluded from that metric's interval.

    Attributes:
        by: The column that identifies a cluster. Null values form a single cluster.
        confidence: The confidence level, as the fraction of replicates that an interval covers.
    """

    by: str = "id"
    confidence: float = 0.95
    replicates: int = 200
    buckets: int = 1000
    seed: int = 0

    def __post_init__(self) -> None:
        if not 0 < self.confidence < 1:
            raise ConfigError("the confidence must lie between 0 and 1")
        if (
            min(self.replicates, self.buckets) < 2
            or self.replicates * self.buckets > MAX_WEIGHTS
        ):
            raise ConfigError(
                f"replicates and buckets must be at least 2, and their product at most {MAX_WEIGHTS}"
            )

    def class_intervals(
        self, examples: DataFrame, prediction_col: str = "predicted_class"
    ) -> DataFrame:
        """Return the `estimate` and its `low` and `high` bounds per `class_id` and `metric` (precision, recall, F1)."""
        scores = _unpivot_metrics(
            self._replicated(examples, [prediction_col]),
            ["class_id", "replicate"],
            _CLASS_METRICS,
        )
        return scores.groupBy("class_id", "metric").agg(
            _point_estimate("score").alias("estimate"), *self._interval("score")
        )

    def compare(self, examples: DataFrame, old_col: str, new_col: str) -> DataFrame:
        """Compare two prediction columns per overall `metric`: `old_score`, `new_score` and `gain` with its interval.

        This is a paired bootstrap: both columns are scored on the same replicates, so examples that are hard for both
        models do not widen the interval.
        """
        metric_columns = [
            F.expr(expr).alias(metric) for metric, expr in _OVERALL_METRICS.items()
        ]
        scores = (
            self._replicated(examples, [old_col, new_col])
            .groupBy("model", "replicate")
            .agg(*metric_columns)
        )
        return (
            _unpivot_metrics(
                scores,
                ["model", "replicate"],
                {metric: metric for metric in _OVERALL_METRICS},
            )
            .groupBy("metric", "replicate")
            .agg(
                F.min_by("score", "model").alias("old_score"),
                F.max_by("score", "model").alias("new_score"),
            )
            # Round so that identical predictions have zero gain regardless of floating-point summation order.
            .withColumn("gain", F.expr("round(new_score - old_score, 12)"))
            .groupBy("metric")
            .agg(
                *[
                    _point_estimate(name).alias(name)
                    for name in ("old_score", "new_score", "gain")
                ],
                *self._interval("gain"),
            )
        )

    def _replicated(self, examples: DataFrame, answers: Sequence[str]) -> DataFrame:
        """Compute `_COUNT_COLUMNS` per `model`, `replicate` and `class_id`. Replicate 0 is the original sample."""
        require_columns(examples, [self.by, "true_class", *answers])
        bucket = (self._draw(self.by) % self.buckets).alias("bucket")
        class_counts_expr = "stack(2, true_class, count, 0L, IF(answer <=> true_class, count, 0L), answer, 0L, count, 0L)"
        return (
            examples.filter("true_class IS NOT NULL")
            .select(
                bucket,
                "true_class",
                F.posexplode(F.array(*answers)).alias("model", "answer"),
            )
            .groupBy(
                "bucket",
                "model",
                F.col("true_class").cast("long"),
                F.col("answer").cast("long"),
            )
            .count()
            .selectExpr(
                "bucket",
                "model",
                f"{class_counts_expr} AS (class_id, {', '.join(_COUNT_COLUMNS)})",
            )
            .filter("class_id IS NOT NULL")
            .groupBy("bucket", "model", "class_id")
            .agg(*[F.sum(name).alias(name) for name in _COUNT_COLUMNS])
            .join(F.broadcast(self._weights(examples.sparkSession)), "bucket")
            .groupBy("model", "replicate", "class_id")
            .agg(
                *[F.expr(f"sum(weight * {name}) AS {name}") for name in _COUNT_COLUMNS]
            )
        )

    def _weights(self, spark: SparkSession) -> DataFrame:
        """Return the resampling weight of each bucket in each replicate."""
        replicate_expr = f"explode(sequence(0, {self.replicates})) AS replicate"
        poisson_expr = " + ".join(
            f"int(draw >= {threshold})" for threshold in POISSON_CDF_THRESHOLDS
        )
        return (
            spark.range(self.buckets)
            .selectExpr("id AS bucket", replicate_expr)
            .withColumn("draw", self._draw("bucket", "replicate"))
            .selectExpr(
                "bucket", "replicate", f"IF(replicate = 0, 1, {poisson_expr}) AS weight"
            )
        )

    def _draw(self, *columns: str) -> Column:
        """Hash the seed and `columns` to a 32-bit value, using MD5 so that other engines can reproduce it."""
        hash_input = F.concat_ws(
            ":",
            F.lit(str(self.seed)),
            *[F.col(name).cast("string") for name in columns],
        )
        return F.conv(F.substring(F.md5(hash_input), 1, 8), 16, 10).cast("long")

    def _interval(self, column: str) -> list[Column]:
        tail_prob = (1 - self.confidence) / 2
        resampled = F.when(F.col("replicate") > 0, F.col(column))
        return [
            F.percentile(resampled, tail_prob).alias("low"),
            F.percentile(resampled, 1 - tail_prob).alias("high"),
        ]


def _point_estimate(column: str) -> Column:
    return F.max(F.when(F.col("replicate") == 0, F.col(column)))


def _unpivot_metrics(
    df: DataFrame, id_columns: Sequence[str], metric_exprs: Mapping[str, str]
) -> DataFrame:
    stack_args = ", ".join(
        f"'{metric}', {expr}" for metric, expr in metric_exprs.items()
    )
    return df.selectExpr(
        *id_columns, f"stack({len(metric_exprs)}, {stack_args}) AS (metric, score)"
    )
