"""K-fold cross-validation, in which every example is scored by a model that was not trained on it.

Splitting by `id` measures performance on new purchases. Grouping by merchant or account measures how well a model
generalizes to unseen merchants or households.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthbook.config import Config
from hearthbook.errors import ConfigError, InputError
from hearthbook.learning.classifier import Classifier
from hearthbook.learning.models import RoundScore, fit_model, evaluate_rounds
from hearthbook.operators.examples import LABEL
from hearthbook.operators.rows import require_columns
from hearthbook.workspace import (
    job_scratch,
    materialize,
    materialize_outcome,
    run_concurrently,
)

MAX_FOLDS = 100
# Each running fit uses roughly as much temporary storage as the examples themselves.
MAX_CONCURRENT_FITS = 5


@dataclass(frozen=True)
class Folds:
    """Materialized examples with a `fold` column, and the `numbers` of the non-empty folds."""

    examples: DataFrame
    numbers: Sequence[int]

    @classmethod
    def deal(
        cls,
        examples: DataFrame,
        num_folds: int,
        group_cols: Sequence[str] = ("id",),
        seed: int = 0,
    ) -> "Folds":
        """Assign labelled examples to folds, keeping rows with equal `group_cols` (including nulls) in the same fold.

        The fold is a hash of those columns, so it needs no shuffle and does not depend on row order. The output is
        partitioned by fold, so scans can prune the folds they do not need.
        """
        if not (group_cols and 2 <= num_folds <= MAX_FOLDS):
            raise ConfigError(
                f"examples are dealt by at least one column into 2 to {MAX_FOLDS} folds"
            )
        require_columns(examples, [LABEL, *group_cols])
        # The "fold" salt makes this hash independent of those used for the train split and a learner's inner folds.
        fold = F.pmod(
            F.xxhash64(F.lit("fold"), F.lit(seed), *group_cols), F.lit(num_folds)
        ).cast("int")
        folds_df = materialize(
            examples.filter(F.isnotnull(LABEL)).withColumn("fold", fold), ["fold"]
        )
        fold_ids = sorted(
            fold_id for (fold_id,) in folds_df.select("fold").distinct().collect()
        )
        if len(fold_ids) < 2:
            raise InputError(
                f"the examples differ too little in {list(group_cols)} to fill two folds"
            )
        return cls(folds_df, fold_ids)

    def score(self, config: Config, fold_id: int) -> list[RoundScore]:
        """Train on the other folds and evaluate on this one at each of the model's round counts."""
        with job_scratch():
            return evaluate_rounds(*self._fit_without(fold_id, config))

    def probabilities(self, config: Config, telling_only: bool = False) -> DataFrame:
        """Return each example's `id` and label, with the out-of-fold `probability` of every candidate `class_id`.

        With `telling_only`, a class other than the label is dropped when its probability is guaranteed to be below that
        class's mean probability on its own examples. This prunes most classes and keeps everything `LabelNoise` needs.
        It requires unique ids.
        """
        spark = self.examples.sparkSession

        def predict_fold(fold_id: int) -> DataFrame:
            model, held_out_df = self._fit_without(fold_id, config)
            return model.class_probabilities(held_out_df).select(
                "id", LABEL, "class_id", "probability"
            )

        def predict_and_prune_fold(fold_id: int) -> DataFrame:
            scores_df = (
                first_fold_df if fold_id == self.numbers[0] else predict_fold(fold_id)
            )
            keep_condition = f"class_id = {LABEL} OR probability >= coalesce(floor, 0)"
            return (
                scores_df.join(F.broadcast(lower_bounds_df), "class_id", "left")
                .filter(keep_condition)
                .select(scores_df.columns)
            )

        if telling_only:
            first_fold_df = predict_fold(self.numbers[0])
            lower_bounds_df = self._floors(first_fold_df)
        predict_fn = predict_and_prune_fold if telling_only else predict_fold
        jobs = [
            partial(materialize_outcome, spark, partial(predict_fn, fold_id))
            for fold_id in self.numbers
        ]
        return reduce(
            DataFrame.union, run_concurrently(spark, *jobs, at_once=MAX_CONCURRENT_FITS)
        )

    def _floors(self, scores_df: DataFrame) -> DataFrame:
        """Return a lower bound (`floor`) per `class_id` on its mean probability over its own examples.

        Examples missing from `scores_df` count as 0, and 1e-6 is subtracted to allow for rounding error.
        """
        label_scores_df = scores_df.filter(f"class_id = {LABEL} AND id IS NOT NULL")
        sums_df = label_scores_df.groupBy(LABEL).agg(F.expr("sum(probability) AS sum"))
        totals_df = sums_df.join(self.examples.groupBy(LABEL).count(), LABEL)
        return materialize(
            totals_df.selectExpr(f"{LABEL} AS class_id", "sum / count - 1e-6 AS floor")
        )

    def _fit_without(
        self, fold_id: int, config: Config
    ) -> tuple[Classifier, DataFrame]:
        is_held_out = F.col("fold") == fold_id
        return fit_model(
            self.examples.filter(~is_held_out), config
        ), self.examples.filter(is_held_out)
